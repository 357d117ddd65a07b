"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

SuperMinHash gives every shingle a permutation of the signature's slots.  In round j each
shingle bids for the j-th slot of its permutation with a fresh random value; a slot goes to
the lowest bid of the first round that reaches it.  A document stops as soon as all its slots
are taken, which for long texts is after one or two rounds, and the correlated ranks give
estimates of lower variance than independent hash functions.

Documents with equal shingle sets form one class, and only one of them is compared.  Classes
whose signatures agree in a band meet in a bucket; of buckets with the same members one is kept.
Full shingle sets are compared where a bucket is held, and what leaves the task are links that
join two groups there, fewer than the members, however many pairs are alike.  First every class
goes to its largest bucket only, which joins nearly all there is to join; crowded buckets are cut
into blocks, and a few rounds mix these anew.  A last round takes all buckets whose members are
still in several groups, and compares those outside the main group with all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.byte_text import LOWER, mix, prefix_hashes, run_hashes, slices, span_hashes, text_bytes, words
from usagelens.llm.components import components
from usagelens.llm.storage import stored

#: Everything but ASCII white space belongs to a word.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[9:14] = WORD_BYTES[32] = False

#: Slots of a signature, a prime so that every step size visits all slots.
SLOTS = 163
#: At a similarity of 0.8, 32 bands of 5 slots miss a pair with probability 4e-6.
BANDS, ROWS = 32, 5
#: Members of a bucket, and shingles of all of them, that are compared at a time.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20
#: Rounds in the largest buckets, each with other blocks, before the last one.
ROUNDS = 3
#: Bits of the filter that spares most texts without candidates a second reading.
FILTER_BITS = 1 << 26


def shingle_sets(raw: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, concatenated, and the offsets between documents.

    A document with fewer words than ``size`` has one shingle, all its words; without words it has none.
    """
    data = LOWER[raw]
    starts, stops, doc = words(data, ends, WORD_BYTES)
    n = len(ends) - 1
    count = np.bincount(doc, minlength=n)
    hashes = span_hashes(prefix_hashes(data), starts, stops)
    runs = run_hashes(hashes, size)
    own = doc[: len(runs)] == doc[size - 1 :] if len(runs) else np.empty(0, bool)
    parts, owners = [runs[own]], [doc[: len(runs)][own]]
    first = np.concatenate([[0], np.cumsum(count)])
    for length in range(1, size):
        short = np.flatnonzero(count == length)
        if len(short):
            parts.append(run_hashes(hashes, length)[first[short]] ^ np.uint64(length))
            owners.append(short)
    owner = np.concatenate(owners)
    values = np.concatenate(parts)
    if len(parts) > 1:
        order = np.argsort(owner, kind="stable")
        owner, values = owner[order], values[order]
    edges = np.searchsorted(owner, np.arange(n + 1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(n + 1))


def signatures(values: np.ndarray, edges: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one byte per slot, of the sets that lie between ``edges``."""
    n = len(edges) - 1
    owner = np.repeat(np.arange(n), np.diff(edges))
    free = np.uint64(2**64 - 1)
    table = np.full(n * slots, free)
    slot = (values % np.uint64(slots)).astype(np.int64)
    step = ((values >> np.uint64(32)) % np.uint64(slots - 1)).astype(np.int64) + 1
    for j in range(slots):
        if not len(values):
            break
        place = owner * slots + slot
        bid = np.flatnonzero(table[place] == free)
        np.minimum.at(table, place[bid], mix(values[bid] + np.uint64(0x9E3779B97F4A7C15 * (j + 1) % 2**64)))
        slot += step
        slot[slot >= slots] -= slots
        going = (table.reshape(n, slots) == free).any(axis=1)[owner]
        if not going.all():
            values, owner, slot, step = values[going], owner[going], slot[going], step[going]
    return (table.reshape(n, slots) & np.uint64(255)).astype(np.uint8)


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return (total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def signature_table(docs: DataFrame, size: int) -> DataFrame:
    """Per document (columns id, text): set size, a 128-bit fingerprint of the set, and its signature."""

    def sign(batches):
        for batch in batches:
            raw, ends = text_bytes(batch.column(1))
            for a, b in slices(ends):
                values, edges = shingle_sets(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a], size)
                sig = signatures(values, edges)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b],
                        pa.array(np.diff(edges)),
                        pa.array(_sums(mix(values), edges)),
                        pa.array(_sums(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), edges)),
                        pa.array([x.tobytes() for x in sig], pa.binary()),
                    ],
                    names=["id", "n", "f1", "f2", "sig"],
                )

    return docs.mapInArrow(sign, "id long, n long, f1 long, f2 long, sig binary")


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with the remainders of all ids; its size does not grow with them."""
    slot = F.pmod("id", F.lit(FILTER_BITS))
    parts = ids.groupBy(F.floor(slot / 32768).alias("part")).agg(F.bitmap_construct_agg(slot % 32768).alias("bits")).toArrow()
    bitmap = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    if len(parts):
        bitmap[parts["part"].to_numpy()] = np.frombuffer(b"".join(parts["bits"].to_pylist()), np.uint8).reshape(-1, 4096)
    return bitmap.reshape(-1)


def set_table(docs: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """The full sets of shingle hashes (columns id, text) of documents that pass a filter of ids."""
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batches):
        for batch in batches:
            slot = batch.column(0).fill_null(0).to_numpy() % FILTER_BITS
            batch = batch.filter(pa.array(known.value[slot >> 3] >> (slot & 7) & 1 == 1))
            raw, ends = text_bytes(batch.column(1))
            for a, b in slices(ends):
                values, edges = shingle_sets(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a], size)
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], lists], names=["id", "shingles"])

    return docs.mapInArrow(read, "id long, shingles array<long>")


def group_links(component: np.ndarray, asks: np.ndarray, edges: np.ndarray, values: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the groups of one block: pairs of components, fewer than there are components.

    Members marked in ``asks`` are compared with all others, on their whole sets.  An index from
    shingles to members counts one member's common shingles with all others at once.
    """
    names, label = np.unique(component, return_inverse=True)
    found: list[tuple[int, int]] = []
    if len(names) < 2:
        return found
    sizes, m = np.diff(edges), len(component)
    code = np.unique(values, return_inverse=True)[1]
    owner = np.repeat(np.arange(m), sizes)[np.argsort(code, kind="stable")]
    count = np.bincount(code)
    first = np.cumsum(count) - count
    for k in np.flatnonzero(asks):
        own = code[edges[k] : edges[k + 1]]
        n = count[own]
        place = np.arange(n.sum()) + np.repeat(first[own] - np.cumsum(n) + n, n)
        met = np.bincount(owner[place], minlength=m)
        near = (100 * met >= percent * (sizes[k] + sizes - met)) & (label != label[k])
        for other in np.unique(label[near]):
            found.append((int(component[k]), int(component[np.argmax(label == other)])))
            label[label == other] = label[k]
        if (label == label[0]).all():
            break
    return found


def _whole_blocks(batches):
    """The rows of batches sorted by block, in tables that end where a block ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        last = int(np.searchsorted(block, block[-1]))  # the last block may go on in the next batch
        if held and (last or held[-1].column("block")[0].as_py() != block[0]):
            yield pa.Table.from_batches([*held, batch[:last]])
            held = []
        elif last:
            yield pa.Table.from_batches([batch[:last]])
        held.append(batch[last:])
    if held:
        yield pa.Table.from_batches(held)


def _links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups that meet in each block; ``rows`` are (block, id, component, asks)."""

    def compare(batches):
        for table in _whole_blocks(batches):
            block, component, asks = (table[c].to_numpy() for c in ("block", "component", "asks"))
            shingles = table["shingles"].combine_chunks()
            values, edges = shingles.values.to_numpy(), shingles.offsets.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
            found = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                found += group_links(component[a:b], asks[a:b], edges[a : b + 1] - edges[a], values[edges[a] : edges[b]], percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in found], pa.int64()) for n in (0, 1)], names=["a", "b"])

    placed = rows.join(sets, "id").select("block", "component", "asks", "shingles").repartition("block").sortWithinPartitions("block")
    return placed.mapInArrow(compare, "a long, b long")


def _across_blocks(rows: DataFrame) -> DataFrame:
    """Blocks in which every member outside its bucket's main group meets all members of the bucket.

    Outsiders are dealt to rows of cells and all members to columns; a cell compares its
    outsiders with the members of its column.
    """
    counts = rows.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("others"), F.sum("n").alias("all"))
    lines = F.ceil(F.col("blocks") * F.col("others") / F.col("all"))
    dealt = rows.join(main, "bucket").withColumn("lines", lines)
    line, column = F.pmod(F.xxhash64("id", F.lit("line")), "lines"), F.pmod(F.xxhash64("id", F.lit("column")), "blocks")
    met = dealt.select("bucket", "id", "component", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("lines") - 1)).alias("line"), column.alias("column"))
    asking = dealt.where("component != main").select("bucket", "id", "component", F.lit(True).alias("asks"), line.alias("line"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("column"))
    return met.unionByName(asking).select(F.xxhash64("bucket", "line", "column").alias("block"), "id", "component", "asks")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """One row per document row: its set size and the group it belongs to.

    Two documents are linked if their sets of ``words``-word shingles (lower-cased ASCII, split
    at white space) have a Jaccard similarity of at least ``percent`` / 100.  Returns ``id_col``,
    ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (whether the
    row is that document).  A null or wordless text has an empty set and links with nothing.  Ids
    are integers and should be unique; rows that share an id share its group.  Rows without an id
    are never linked: their component is null and they are kept.  ``block`` is the number of
    members compared at a time; it does not change the groups.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    signed = stored(signature_table(texts, words), "signatures")
    # Equal sets have equal signatures.
    classes = signed.where("n > 0 and id is not null").groupBy("n", "f1", "f2").agg(F.first("sig").alias("sig"), F.min("id").alias("id"))
    classes = stored(classes, "classes")

    band = [F.xxhash64(F.lit(k), F.substring("sig", k * ROWS + 1, ROWS)) for k in range(BANDS)]
    bands = classes.select("id", F.explode(F.array(*band)).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bands.join(shared, "bucket").join(classes.select("id", "n"), "id"), "shared-buckets")
    alike = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"x{k}") for k in (1, 2)]
    buckets = members.groupBy("bucket", "size").agg(F.sum("n").alias("total"), *alike)
    buckets = buckets.groupBy("size", "total", "x1", "x2").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.greatest(F.col("size") / block, F.col("total") / BLOCK_SHINGLES)).alias("blocks")
    members = stored(members.select("id", "bucket").join(buckets.select("bucket", "size", blocks), "bucket"), "buckets")
    sets = stored(set_table(texts, words, id_filter(members)), "sets")

    groups = stored(members.select(F.col("id").alias("node"), F.col("id").alias("component")).distinct(), "groups")

    def open_buckets(members: DataFrame) -> DataFrame:
        """Members, with their groups, of buckets that hold more than one group."""
        rows = members.join(groups.withColumnRenamed("node", "id"), "id")
        mixed = rows.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
        return stored(rows.join(mixed.select("bucket"), "bucket", "left_semi"), "open-buckets")

    largest = members.groupBy("id").agg(F.max(F.struct("size", "bucket", "blocks")).alias("b")).select("id", "b.bucket", "b.blocks")
    for turn in range(ROUNDS + 1):
        # Buckets held as one block have been compared in the first round.
        rows = open_buckets(members if turn == ROUNDS else largest.where("blocks > 1") if turn else largest)
        if rows.isEmpty():
            continue
        if turn < ROUNDS:
            cut = F.xxhash64("bucket", F.pmod(F.xxhash64("id", F.lit(turn)), "blocks"))
            rows = rows.select(cut.alias("block"), "id", "component", F.lit(True).alias("asks"))
        else:
            rows = _across_blocks(rows)
        joined = components(_links(rows, sets, percent))
        # Links join groups, so groups stand for their members.
        moved = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("own")), "component", "left")
        groups = stored(moved.select("node", F.coalesce("own", "component").alias("component")), "groups")

    found = signed.join(classes.select("n", "f1", "f2", F.col("id").alias("class_id")), ["n", "f1", "f2"], "left")
    found = found.join(groups, found.class_id == groups.node, "left")
    component = F.coalesce("component", "class_id", "id")
    return found.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
