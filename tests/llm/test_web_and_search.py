"""Archives, url filters, vector search and the piece codec, on small made-up inputs."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm import bit_sliced_search, piece_codec, url_templates, warc_archive


def test_archive_stores_equal_payloads_once(spark, tmp_path):
    big = "<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n" * 80
    rows = [(1, "http://a/x y", big), (2, None, big), (9, "http://a/9", big), (4, "http://a/4", "small"), (5, "http://a/5", "small"), (6, "u", None), (7, "", "")]
    warc_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/warc")
    got = {r.record: r for r in warc_archive.read_archive(spark, f"{tmp_path}/warc").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 9: ("response", None), **{k: ("response", None) for k in (4, 5, 6, 7)},
    }
    for k, _, html in rows:
        raw = (html or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert got[k].payload is None if k in (1, 2) else bytes(got[k].payload) == raw
    assert got[1].url == "http://a/x%20y" and got[2].url is None
    whole = warc_archive.with_payloads(warc_archive.read_archive(spark, f"{tmp_path}/warc")).collect()
    assert {r.record: bytes(r.payload).decode() for r in whole} == {k: html or "" for k, _, html in rows} and len(whole) == len(rows)
    lost = warc_archive.with_payloads(warc_archive.read_archive(spark, f"{tmp_path}/warc").where("record != 9"))
    assert {r.record for r in lost.where("payload is null").collect()} == {1, 2}


def test_longest_rule_wins_and_templates_decide_the_rest(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "bad.net/ads/1")]
    urls = ["http://WWW.Example.org/es/a?x", "https://example.org/en", "http://notexample.org/es/", "http://example.org", None, "no url", "ftp://x.org?/es/"]
    urls += [f"http://bad.net/ads/1{k}" for k in range(30)] + ["http://bad.net/ads/77", "http://bad.net/news/77"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(7)] == [
        ("www.example.org", "/es/a", "example.org/es/"), ("example.org", "/en", "org/"), ("notexample.org", "/es/", "org/"),
        ("example.org", "", None), ("", "", None), ("", "", None), ("x.org", "", None),
    ]
    assert got[37].rule is None and got[37].template == "/ads/*" and got[37].verdict == "block"
    assert len(got) == len(urls) and url_templates.judge_urls(pages.limit(0), rules).collect() == []


def test_templates_are_as_deep_and_wide_as_labels_differ(spark):
    rules = [("block", f"a.org/2024/05/12/casino/{k}") for k in range(1, 4)] + [("allow", f"a.org/2024/05/12/news/{k}") for k in range(1, 4)]
    rules += [("block", "b.org/u7/"), ("allow", "b.org/u8/")]
    urls = [f"http://a.org/2024/05/12/{kind}/{k}" for kind in ("casino", "news") for k in range(10, 100)]
    urls += [f"http://b.org/u{k}/x{j}" for k in range(1_100) for j in range(4)]
    got = {r.url: r for r in url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert [got[f"http://a.org/2024/05/12/{kind}/77"].verdict for kind in ("casino", "news")] == ["block", "allow"]
    assert got["http://b.org/u9/x1"].template.startswith("/u9") and len(got) == len(urls)


def test_host_shares_need_no_task_per_host(spark):
    tree = spark.createDataFrame([("a", 3, 3), ("a", 2, 0), ("b", 0, 0)], "host string, labelled long, blocked long")
    shares = url_templates._host_purity(tree, 0.2)
    assert sorted((r.host, r.purity) for r in shares.collect()) == [("a", 0.4), ("a", 0.4), ("b", 0.2)]
    assert "Window" not in shares._jdf.queryExecution().toString()


@pytest.mark.parametrize("block_rows", [1 << 16, 50])
def test_search_equals_full_scores(spark, block_rows):
    rng = np.random.default_rng(0)
    rows = [(int(k), rng.normal(0, 0.3, 8).tolist()) for k in range(200)]
    rows += [(k, rows[3][1]) for k in range(300, 340)]  # many ties
    odd = [(400, None), (401, [None] + [0.0] * 7), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").select("vec_id", bit_sliced_search.quantise(F.col("v")).alias("v"))
    index = bit_sliced_search.build_index(vectors, "vec_id", "v", block_rows)
    found = bit_sliced_search.top_k(index, vectors.where("vec_id % 20 = 0"), "vec_id", "v", k=7).collect()
    whole = {k: np.floor(64 * np.array(v)).astype(int) for k, v in rows}
    for q in [k for k in whole if k % 20 == 0]:
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_model_library_and_decode_exactly(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    with open(model_file, "rb") as file:
        model = piece_codec.PieceModel(file.read())
    names = SentencePieceProcessor(model_file=model_file)
    rng = random.Random(0)
    parts = ["the", " ", "   ", "tion", "\n", "\0", "é", "中文", "😀", "12", "ing", "\t", "THE", "!!", "ab" * 20]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(300)] + ["", None, "x" * 20_000, "ab" * 9_000, " "]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, piece_ids int")
    for r in piece_codec.decode(piece_codec.encode(docs, model), model).collect():
        assert r.decoded == texts[r.doc_id]
        assert r.piece_ids == (None if texts[r.doc_id] is None else names.encode(texts[r.doc_id]))


def test_unigram_search_finds_the_best_path():
    pieces = {p: (i, s) for i, (p, s) in enumerate([("a", -2.0), ("b", -2.5), ("ab", -3.0), ("ba", -2.2), ("aba", -6.0), ("▁", -1.0), ("▁a", -2.1)], 1)}
    model = piece_codec.PieceModel.of(pieces, {}, merges=False)

    def best(text: str) -> float:
        score = [0.0]
        for end in range(1, len(text) + 1):
            score.append(max(score[s] + pieces[text[s:end]][1] for s in range(max(0, end - 3), end) if text[s:end] in pieces))
        return score[-1]

    names = {i: (p, s) for p, (i, s) in pieces.items()}
    rng = random.Random(1)
    for n in (1, 5, 40, 9_000):  # the last is longer than the window
        text = "▁" + "".join(rng.choice("ab") for _ in range(n))
        ids, _ = model.search(text)
        assert "".join(names[i][0] for i in ids) == text
        assert sum(names[i][1] for i in ids) == pytest.approx(best(text))


def test_characters_that_stand_alone_are_remembered_once():
    model = piece_codec.PieceModel.of({"▁": (1, 0.0), "a": (2, 0.0), "b": (3, 0.0), "ab": (4, -1.0), "é": (5, 0.0)}, {}, merges=True)
    ids, ends = model.encode(["éabé?", "?éé ab", "ab?"])
    assert ids.tolist() == [1, 5, 4, 5, 0, 1, 0, 5, 5, 1, 4, 1, 4, 0]
    assert ends.tolist() == [0, 5, 11, 14]
    assert set(model.known) == {"▁", "é", "ab", "?", "▁ab"}
