"""The stages of the corpus pipeline, and the operators' limits, on small made-up texts."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.test_text_operators import words
from usagelens.llm import bit_sliced_search, personal_data, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], DOCS)


def test_a_corpus_without_language_labels_is_kept(spark):
    docs = _docs(spark, [(1, "some text here", None), (2, None, "en"), (3, "", None)])
    assert pipeline.known_languages(spark, docs, "").count() == 3


def test_rejected_languages_go(spark):
    rng = random.Random(0)
    texts = {lang: [" ".join(rng.choice(vocabulary.split()) for _ in range(40)) for _ in range(60)] for lang, vocabulary in
             {"en": "the house and a tree with many green leaves stands there", "de": "das haus und ein baum mit vielen blättern steht dort"}.items()}
    rows = [(n, t, lang) for n, (lang, t) in enumerate((lang, t) for lang, all_ in texts.items() for t in all_)]
    docs = _docs(spark, [*rows, (900, "12 34 56", None), (901, "這是一個完全不同的語言的句子" * 5, None)])
    kept = {r.doc_id for r in pipeline.known_languages(spark, docs, "").collect()}
    assert len(kept & {i for i, _, _ in rows}) >= 118 and not kept & {900, 901}


def test_one_document_of_each_group_stays(spark):
    a, b, c = words(1, 60), words(2, 60), words(3, 60)
    near = f"{a} more"
    rows = [(1, a, "x"), (2, near, "x"), (3, b, "x"), (4, None, "x"), (5, "", "x")]
    assert sorted(r.doc_id for r in pipeline.one_of_each_group(spark, _docs(spark, rows), "").collect()) == [1, 3, 4, 5]
    # Row 3 comes twice, and id 7 stands for a copy and for a text of its own.
    rows += [(3, b, "x"), (7, a, "x"), (7, c, "x"), (None, c + " z", "x")]
    kept = [r.text for r in pipeline.one_of_each_group(spark, _docs(spark, rows), "").collect()]
    assert sorted(kept, key=str) == sorted([next(t for t in kept if t in (a, near)), b, c, None, "", c + " z"], key=str)


def test_whole_pipeline(spark, tmp_path):
    item = words(9, 12)
    rows = [(n, f"{words(n, 50)} mail bob{n}@example.org", "x") for n in range(20, 60)] + [(1, f"{words(5, 30)} {item}", "x"), (2, f"{words(20, 50)} mail bob20@example.org", "x")]
    _docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {2, *range(21, 60)}
    assert all(r.text.endswith("mail [EMAIL]") and r.n_chars == len(r.text) and r.piece_ids for r in got.values())


def test_search_of_empty_tables_gives_no_rows(spark):
    vectors = spark.createDataFrame([(k, [k, 1]) for k in range(40)], "vec_id long, v array<long>")
    index, empty = (bit_sliced_search.build_index(x, "vec_id", "v") for x in (vectors, vectors.limit(0)))
    assert bit_sliced_search.top_k(empty, vectors, "vec_id", "v").collect() == []
    assert bit_sliced_search.top_k(index, vectors.limit(0), "vec_id", "v").collect() == []


def _luhn(digits: str) -> bool:
    return sum(int(c) if n % 2 == 0 else sum(divmod(2 * int(c), 10)) for n, c in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(re.sub("[^0-9]", "", x)) <= 19 and _luhn(re.sub("[^0-9]", "", x))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15),
}


def test_personal_data_equals_plain_patterns(spark, tmp_path):
    rng = random.Random(8)
    parts = ["bob", "@", "ex.org", ".", "10.0.0.1", "256.1.1.1", "4111 1111 1111 1111", "5500-0000-0000-0004", "+49 (30) 123-4567", " ", "-", "7", "%", "é", "😀", "\n", "card", "192.168", ".5.6", "+1", "DE89 3704 0044 0532 0130 00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(300)] + [None, "", "10.0.0.1 " * 700]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.personal_data_spans(spark, str(tmp_path)).collect():
        text = texts[r.doc_id] or ""
        want = sorted((m.start(), n, m.end(), kind) for n, (kind, (pattern, fits)) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text) if fits(m[0]))
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(w[3] == k for w in want) for k in PATTERNS), text
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_long_logs_take_time_in_proportion(spark):
    def seconds(n: int) -> float:
        docs = spark.createDataFrame([(1, "from 10.20.30.40 to bob@example.org\n" * n)], "doc_id long, text string")
        start = time.monotonic()
        clean = personal_data.redact(docs).select(F.sha2("text", 256)).first()[0]
        assert clean == hashlib.sha256(("from [IP] to [EMAIL]\n" * n).encode()).hexdigest()
        return time.monotonic() - start

    seconds(2_000)
    short, long = seconds(15_000), seconds(60_000)  # 0.5 and 2 MB
    assert long < 8 * short
