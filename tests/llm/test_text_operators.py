"""Operators on documents, on small tables made up for these tests."""

import collections
import itertools
import hashlib
import re

import numpy as np
import pytest

from usagelens.llm import decontamination, language_id, near_duplicates, personal_data, quality_network, repeated_passages
from usagelens.llm.components import components

DOCS = "doc_id long, text string, extra string"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n))


def test_decontamination_marks_whole_windows_only(spark):
    item = words(1, 12)
    docs = spark.createDataFrame(
        [(1, f"Start {item.upper()} end", "x"), (2, " ".join(item.split()[:9]), "x"), (3, "only SHORT item, here", None), (4, None, None), (5, "", "x"), (5, "", "x")],
        "doc_id long, text string, items string",
    )
    benchmark = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (10, "...")], "item_id long, text string")
    for size in (decontamination.PART_BYTES, 40):  # a benchmark read at once and in several parts
        marked = decontamination.mark_overlaps(docs, benchmark, part_bytes=size)
        got = sorted((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in marked.collect())
        assert got == [(1, 14, 12, ("7",)), (2, 9, 0, ()), (3, 4, 2, ("8",)), (4, 0, 0, ()), (5, 0, 0, ()), (5, 0, 0, ())]
    kept = decontamination.remove_contaminated(docs.drop("items"), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 5]
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(docs.drop("items"), benchmark).collect()}
    assert cut[1] == "Start  end" and cut[3] == "only , here" and cut[4] is None


def test_near_duplicates_equal_an_exact_comparison(spark):
    base = words(2, 60).split()
    rows = []
    for k in range(80):  # copies that differ in a few words, so that some links are just missed
        text = list(base)
        for j in range(k % 7):
            text[(k * 11 + j * 8) % 60] = f"w{k}x{j}"
        rows.append((k + 10, " ".join(text), "x"))
    rows += [(1, None, None), (2, " \n ", "x"), (3, "one", "x"), (4, "ONE", "x"), (5, words(3, 50), "x"), (6, words(3, 50), None)]
    docs = spark.createDataFrame(rows, DOCS)
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, words=2).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []


def test_crowded_buckets_lose_no_link(spark):
    # A long shared template, and pairs that are just similar enough among many that are not.
    shared, rows, pairs = words(8, 150), [], {}
    for k in range(120):
        own = words(100 + k // 2 if k < 40 else 100 + k, 60).split()
        if k < 40 and k % 2:
            own[-18:] = words(500 + k, 18).split()
            pairs[k] = k - 1
        rows.append((k, f"{shared} {' '.join(own)}", "x"))
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, words=2, block=3).collect()}
    assert got == {k: pairs.get(k, k) for k in range(120)}


def test_a_crowd_of_near_copies_returns_fewer_links_than_members():
    rng = np.random.default_rng(0)
    base = np.arange(300)
    sets = [np.unique(np.concatenate([np.delete(base, rng.integers(0, 300, n % 60)), 1_000 * k + np.arange(n % 40)])) for k, n in enumerate(range(1, 201))]
    edges = np.cumsum([0, *map(len, sets)])
    ids = np.arange(200)
    found = near_duplicates.group_links(ids, np.ones(200, bool), edges, np.concatenate(sets), 80)
    group = {i: i for i in ids}
    for a, b in itertools.combinations(ids, 2):
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b])) and group[a] != group[b]:
            group = {i: group[a] if g == group[b] else g for i, g in group.items()}
    joined = {i: i for i in ids}
    for a, b in found:
        joined = {i: joined[a] if g == joined[b] else g for i, g in joined.items()}
    assert len(found) == 200 - len(set(group.values())) < 200
    assert {frozenset(i for i in ids if group[i] == g) for g in group.values()} == {frozenset(i for i in ids if joined[i] == g) for g in joined.values()}


def test_signatures_estimate_similarity():
    values = np.arange(3000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, two = values[:2000], values[500:2500]  # similarity 0.6
    signed = near_duplicates.signatures(np.concatenate([one, two]), np.array([0, 2000, 4000]))
    assert abs((signed[0] == signed[1]).mean() - 0.6) < 0.16


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, 7), (3, 5), (5, 3), (None, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(101, 141)}, 5: 3}


def test_repeated_strings_equal_brute_force(spark):
    passage = words(4, 60)
    texts = ["é" * 300, passage + words(5, 20), words(6, 31) + passage[:215], passage[100:299], "ab" * 180, None, "", words(7, 30), words(7, 30)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    raw = {k: (t or "").encode() for k, t in enumerate(texts)}
    seen = collections.Counter(v[i : i + 200] for v in raw.values() for i in range(len(v) - 199))
    for r in repeated_passages.remove_repeats(docs).collect():
        v = raw[r.doc_id]
        gone = {j for i in range(len(v) - 199) if seen[v[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert (r.n_bytes, bytes(r.kept)) == (len(v), bytes(c for i, c in enumerate(v) if i not in gone))
        assert sum(s.end - s.start for s in r.spans) == len(gone)
    assert repeated_passages.remove_repeats(docs.limit(0)).collect() == []
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("packs_")]
    assert len({(a - b) % 133 for a in repeated_passages.COVER for b in repeated_passages.COVER}) == 133


def test_personal_data_needs_checksums_and_context(spark):
    # Made-up addresses and numbers; the card and account numbers are well-known examples.
    text = "é mail a@b.org, 1.2.3.4 or 1.2.3.400; card 4111 1111 1111 1111 not 4111 1111 1111 1112, +44 20 7946 0958, GB82 WEST 1234 5698 7654 32, 123-45-6789"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, None), (3, "", "x"), (4, "social security 123-45-6789", "x"), (5, "1" * 50_000, "x")], DOCS)
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.personal_data] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1] == [("email", "a@b.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert [k for k, _ in found[4]] == ["ssn"] and not found[2] and not found[3] and not found[5]
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[1].startswith("é mail [EMAIL], [IP] or 1.2.3.400; card [CARD] not") and clean[2] is None


def test_account_numbers_end_where_their_country_says(spark):
    # Well-known example numbers in made-up sentences.
    number, short = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    texts = [f"{number} Bitte", f"{number} BIC COBADEFF", f"an {number} 250 EUR", f"AT12 {number} {short} A", f"{number}0", f"{short}x", f"{number[:-1]}1 Bitte"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.personal_data if s.kind == "iban"] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: [number], 1: [number], 2: [number], 3: [number, short], 4: [], 5: [], 6: []}
    assert personal_data.redact(docs.where("doc_id = 0")).first().text == "[IBAN] Bitte"


def test_languages_are_told_apart(spark):
    text = {"en": "the ship was with them and this thing that they have", "de": "und der die nicht ein schön über auch werden zwischen"}
    rng = np.random.default_rng(0)
    rows = [(k, lang, " ".join(rng.choice(text[lang].split(), 20))) for k in range(60) for lang in text]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    models = language_id.train(docs)
    odd = [(1, "this ship and them", "x"), (2, "SCHÖN und auch", "x"), (3, None, "x"), (4, "123 !?", "x"), (5, "", None), (6, "жщ" * 300, "x")]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(odd, "doc_id long, text string, score string"), models).collect()}
    assert [got[k].lang_pred for k in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert [got[k].rejected for k in range(1, 7)] == [False, False, True, True, True, True]
    assert all(0 <= r.score <= 1 for r in got.values())
    for k, lang in enumerate(models.languages):  # after any two characters, the next ones add up to 1
        after = np.array([ord(c) for c in {*text[lang], "ж"}], np.uint64) | np.uint64(ord("t") << 32 | ord("h") << 16)
        assert np.exp(models.log_probs(after)[:, k].astype(float)).sum() == pytest.approx(1, abs=0.01)
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_every_language_gets_a_limit_of_its_own(spark):
    text = {"de": "und der die nicht ein schön", "en": "the ship was with them", "fr": "les choses sont dans une maison"}
    copies = spark.range(2_500).crossJoin(spark.createDataFrame(list(text.items()), "lang string, text string"))
    models = language_id.train(copies)
    got = {r.lang: (r.lang_pred, r.rejected) for r in language_id.identify(copies.where("id = 0"), models).collect()}
    assert got == {lang: (lang, False) for lang in text}
    assert np.isfinite(models.mean).all() and (models.spread > 0).all()


def test_models_in_parts_keep_every_run(spark):
    rng = np.random.default_rng(3)
    common = [(k, "en", " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(40))) for k in range(60)]
    docs = spark.createDataFrame([*common, (100, "el", "καλημέρα σας")], "doc_id long, lang string, text string")
    whole, split = language_id.train(docs), language_id.train(docs, cells=2_000)
    assert len(whole.parts) == 1 and len(split.parts) > 3 and split.languages == ["el", "en"]
    one, many = ({r.doc_id: r for r in language_id.identify(docs, m).collect()} for m in (whole, split))
    assert many[100].lang_pred == "el" and not many[100].rejected
    for k, r in one.items():
        assert (r.lang_pred, r.rejected) == (many[k].lang_pred, many[k].rejected)
        assert r.cross_entropy == pytest.approx(many[k].cross_entropy, rel=1e-5)


def test_quality_network_learns_symbols(spark):
    rows = [(k, words(k, 40) if k % 2 else words(k, 40).replace(" ", "$$$ "), k % 2) for k in range(200)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k < 150], "doc_id long, quality int")
    network = quality_network.train(docs, labels)
    got = {r.doc_id: r.quality_score for r in quality_network.score_quality(docs, network).collect()}
    assert np.mean([(got[k] > 0.5) == bool(y) for k, _, y in rows if k >= 150]) > 0.95
    assert got[1000] == got[1001] and 0 <= got[1000] <= 1
    # A text's score does not depend on its neighbours in the batch.
    alone = quality_network.score_quality(docs.where("doc_id = 7"), network).first().quality_score
    assert alone == pytest.approx(got[7], abs=1e-5)
    assert hashlib.sha256(network.weights["out"].tobytes()).digest() == hashlib.sha256(quality_network.train(docs, labels).weights["out"].tobytes()).digest()


def test_components_stop_once_every_node_meets_its_smallest(spark, monkeypatch):
    from usagelens.llm import components as module

    passes = []
    star = module._star
    monkeypatch.setattr(module, "_star", lambda links, large: passes.append(large) or star(links, large))
    got = module.components(spark.createDataFrame([(1, 5), (7, 1), (2, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {5: 1, 7: 1, 3: 2} and passes == []
    got = module.components(spark.createDataFrame([(1, 5), (5, 7)], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {5: 1, 7: 1} and len(passes) == 2
