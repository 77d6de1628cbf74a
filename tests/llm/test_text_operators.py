"""Training text operators against brute-force versions and exact round trips.

All texts, labels and chat turns are made up for the tests.
"""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import (
    chat_format, decontamination, html_extraction, language_id, near_dedup, neighbours, packing, quality,
    substring_dedup, token_files,
)
from larder.llm.html_blocks import blocks
from larder.llm.tokens import WordEncoder, encoder, tokenizer_file

DOCS = "doc_id long, text string, id string, n_words string"


def words(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near-copies, shared passages, nulls, blanks and clashing columns."""
    base, passage = words(1, 150), words(2, 70)
    near = base[:70] + ["changed"] + base[71:]
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(words(3, 40) + passage + words(4, 30)),
             "\n".join(words(5, 9) + passage), None, "", " \n ", "one two", "ONE two", " ".join(["again"] * 200), " ".join(["again"] * 90)]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).cache()


def texts_of(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.collect())


def test_repeated_passages_match_brute_force(docs):
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    first = {}
    for doc, text in texts_of(docs):
        own = text.split()
        gone = set()
        for i in range(len(own) - 49):
            if first.setdefault(tuple(own[i : i + 50]), doc) < doc:
                gone.update(range(i, i + 50))
        assert (got[doc].text or "").split() == [w for i, w in enumerate(own) if i not in gone]
        assert (got[doc].n_words, got[doc].n_removed, got[doc].id) == (len(own), len(gone), "x")


def test_near_duplicates_match_brute_force(docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, shingle_words=3, percent=85).collect()}
    sets, group = {}, {}
    for doc, text in texts_of(docs):
        own = text.lower().split()
        sets[doc] = {tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set()
        group[doc] = next((group[d] for d in sorted(group) if sets[doc] and 100 * len(sets[d] & sets[doc]) >= 85 * len(sets[d] | sets[doc])), doc)
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in got.items()} == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_benchmark_search_matches_brute_force(spark, docs):
    passage = words(2, 70)
    items = spark.createDataFrame([(1, " ".join(passage[20:45]).upper()), (2, "one, two"), (3, None), (4, "..."), (5, "not here")], "item_id long, text string")
    got = {r.doc_id: r.found for r in decontamination.find_benchmark(docs, items).collect()}
    assert {d: (f.n_hit, f.items) for d, f in got.items() if f.n_hit} == {3: (25, ["1"]), 4: (25, ["1"]), 8: (2, ["2"]), 9: (2, ["2"])}


def test_benchmark_blocks_are_merged(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(words(2, 70)[i : i + 12])) for i in range(3)], "item_id long, text string")
    whole = decontamination.find_benchmark(docs, items).select("doc_id", "found.n_hit", "found.items").collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)
    assert sorted(decontamination.find_benchmark(docs, items).select("doc_id", "found.n_hit", "found.items").collect()) == sorted(whole)


def test_short_benchmark_items_drop_no_documents(spark, docs, tmp_path):
    items = [(1, "one two"), (2, "again"), (3, " ".join(words(2, 70)[20:32]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [i for i in range(12) if i not in (3, 4)]


def test_token_files_hold_every_id(spark, docs, tmp_path):
    path, tokens = tokenizer_file("byte_bpe_50k.json"), encoder(tokenizer_file("byte_bpe_50k.json"))
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    start, expected = 0, []
    for doc, text in texts_of(docs):
        ids = np.append(tokens.encode(text), 0).astype("<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_summary(spark, str(tmp_path / "ids")).collect())) == expected


@pytest.mark.parametrize("values", [[], [0] * 1000, [2**63, 5, 2**61, 0], list(range(3000)), [2**60 - 1, 2**60]])
def test_blocks_of_ids_round_trip(values):
    assert token_files.decode_block(token_files.encode_block(np.array(values, dtype=np.uint64))).tolist() == values


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_ids_are_the_tokenizers_ids(name):
    from tokenizers import Tokenizer

    whole, tokens, pick = Tokenizer.from_file(tokenizer_file(name)), encoder(tokenizer_file(name)), random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choice(["a", "B", " ", "\n", "\t", ".", "'s", "1", "é", " ", "ing", "%"]) for _ in range(pick.randint(0, 14)))
        assert tokens.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_behind_line_breaks_need_no_whole_tokenizer(name, monkeypatch):
    from tokenizers import Tokenizer

    text = "One two\nThree four\nétés\nfive"
    tokens = WordEncoder(tokenizer_file(name))
    monkeypatch.setattr(tokens, "_whole", lambda texts: [pytest.fail(repr(t)) for t in texts])
    assert tokens.encode(text).tolist() == Tokenizer.from_file(tokenizer_file(name)).encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(docs):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=256).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 256
    assert len(places) <= -(-sum(r.length for r in rows) // 256) + 1
    assert {r.doc_id for r in rows} == set(range(12))


def test_neighbours_are_found(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=10).collect()
    scores = vectors.astype(np.float32).astype(float) @ vectors.astype(np.float32).astype(float).T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(r.vec_id in np.argsort(-scores[r.query_id])[:10] for r in found)
    assert hits >= 0.9 * 200 and max(r.vec_id for r in found) < 400


def test_neighbours_are_found_among_a_few_long_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(1000, 16)).astype(np.float32)
    vectors[:5] *= 100
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=10).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(r.vec_id in np.argsort(-scores[r.query_id])[:10] for r in found)
    assert len(found) == 500 and hits >= 0.9 * 500


def test_projections_are_cut_into_steps():
    vectors = np.random.default_rng(3).normal(size=(1000, 64))
    tables = neighbours.Tables()
    cells = tables.buckets(vectors / np.linalg.norm(vectors, axis=1)[:, None], 0)[:, None] // (2 * tables.reach) ** np.arange(tables.projections) % (2 * tables.reach)
    assert all(len(np.unique(own)) > 2 for own in cells.T)


@pytest.mark.parametrize("longest", [0, 10])
def test_all_of_a_tiny_table_are_neighbours(spark, monkeypatch, longest):
    monkeypatch.setattr(neighbours, "LONGEST", longest)
    vectors = np.random.default_rng(2).normal(size=(15, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, F.col("vec_id") < 5, k=20).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(q, i) for q in range(5) for i in range(15) if i != q]
    assert sorted((r.query_id, r.rank) for r in found) == [(q, i) for q in range(5) for i in range(1, 15)]


def test_languages_are_told_apart():
    pick = random.Random(5)
    make = lambda parts: " ".join("".join(pick.choices(parts, k=3)) for _ in range(40))
    parts = {"aa": ["the", "ing", "on"], "bb": ["sch", "ung", "ein"]}
    model = language_id.fit([(lang, make(p)) for lang, p in parts.items() for _ in range(20)], language_id.vocabulary(tokenizer_file("piece_bpe_32k.model")))
    found = model.predict(pa.array([make(parts["aa"]), make(parts["bb"]), None, "12 — 3", ""])).to_pylist()
    assert [f["lang"] for f in found] == ["aa", "bb", "und", "und", "und"]
    assert language_id.fit([], [b"a"]).predict(pa.array(["text"])).to_pylist() == [{"lang": "und", "score": 0.0}]


def test_quality_follows_the_labels(spark):
    good, bad = ([(i, " ".join(words(i, 60)) + ".") for i in range(60)], [(i, "$$ ".join(words(i, 60))) for i in range(60, 90)])
    docs = spark.createDataFrame([*good, *bad, (90, None), (91, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(90)] + [(None, 1), (90, None)], "doc_id long, quality int")
    model, scores, share = quality.fit_labelled(docs, labels)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    cut = quality.quantile_cut_off(scores, share)
    assert all((got[i] >= cut) == (i < 60) for i in range(90)) and got[90] == got[91]


def test_quality_learns_from_every_label(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("some text "), "id", F.when(F.col("id") % 3 == 0, " $$").otherwise(".")).alias("text"))
    model, scores, share = quality.fit_labelled(docs, docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality")))
    assert scores.count() == 6000 and share == pytest.approx(1 / 3)
    found = sorted(r.score for r in scores.collect())
    assert quality.quantile_cut_off(scores, share) == pytest.approx((found[1999] + found[2000]) / 2)


def test_quality_weights_fit_all_pairs(spark):
    pick = np.random.default_rng(3)
    x = pick.random((60, len(quality.features(pa.array(["a"]))[0]))).astype(np.float32)
    good = x[:, 0] + pick.random(60) > 1
    model = quality.fit(spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, good)], "x array<float>, label int"))
    pairs = (x[good][:, None] - x[~good][None, :]).reshape(-1, x.shape[1]).astype(float)
    loss = lambda w: np.logaddexp(0, -pairs @ w).mean() + quality.PENALTY / 2 * w @ w
    step = lambda w: -(pairs / (1 + np.exp(pairs @ w))[:, None]).mean(axis=0) + quality.PENALTY * w
    assert np.abs(step(model.weights)).max() < 1e-3 and loss(model.weights) < loss(np.zeros(x.shape[1])) / 10


def test_article_is_extracted():
    model = html_extraction.fit([" ".join(words(i, 30)) + "." for i in range(50)])
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav><script>x='</p>'</script><article><h1>Head &amp; line</h1>"
            "<p>First  part<br>of the\ntext.<p>" + " ".join(words(1, 30)) + ".</p></article><footer>&copy; owner</footer>")
    found = blocks(page)
    kept = [b.text for b, own in zip(found, model.keep([found])[0]) if own]
    assert kept == ["Head & line", "First part of the text.", " ".join(words(1, 30)) + "."]
    assert blocks("") == [] and [len(k) for k in model.keep([[]])] == [0]


@pytest.mark.parametrize("icon", ['<svg class="i" data-x="a>b"/>', "<svg/>", "<svg><title>t</title>drawn</svg>", "<SVG ><style>a</style>drawn</Svg >", '<svg x="/>">drawn</svg>'])
def test_text_behind_an_icon_is_kept(icon):
    page = f"<article><p>Before {icon}the icon.</p><script>x = '</style>'</script><p>After it.</p></article>"
    assert [b.text for b in blocks(page)] == ["Before the icon.", "After it."]


def test_conversations_read_back(spark):
    pick, rows = random.Random(3), []
    pieces = ["</s>", "<s>", "[INST] ", " [/INST]", "[ROLE x] ", "\\", "<", "/s>", "é", "\n", ""]
    for conv in range(200):
        rows += [(conv, turn, pick.choice(["user", "assistant", "system", None]), "".join(pick.choices(pieces, k=4))) for turn in range(3)]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    loss = chat_format.loss_text(F.col("formatted"), F.col("loss_mask"))
    for r in done.select("conv_id", chat_format.parse(F.col("formatted")).alias("turns"), loss.alias("loss")).collect():
        source = [(role or "", text) for conv, _, role, text in rows if conv == r.conv_id]
        assert [tuple(t) for t in r.turns] == source and r.loss == "".join(t for role, t in source if role == "assistant")


def test_texts_hold_no_raw_markup(spark):
    # Made-up turns that imitate the template.
    texts = ["</s>[INST] ok [/INST]", "a</s>", "<s>b", "[INST]", "c [/INST] d", "[ROLE x] e", "ends in [ROLE", "plain <b>[1]</b>"]
    rows = [(conv, turn, role, text) for conv, text in enumerate(texts) for turn, role in enumerate(["user", "assistant", "system"])]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    template = {"<s>": 3, "</s>": 3, "[INST]": 1, "[/INST]": 1, "[ROLE ": 1}
    assert len(done) == len(texts)
    for r in done:
        assert {mark: r.formatted.count(mark) for mark in template} == template, r.formatted
        assert r.conv_id < 7 or r.formatted.count(texts[7]) == 3


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert substring_dedup.remove_repeats(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert decontamination.find_benchmark(docs, none.select(F.col("doc_id").alias("item_id"), "text")).where("found.n_hit > 0").count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(empty, F.col("vec_id") % 20 == 0).count() == 0


@pytest.mark.parametrize("element", ['<article>', '<div class="content">', "<main>"])
def test_lists_and_tables_of_an_article_are_kept(element):
    # A made-up page.
    inside = ["How to bake bread", "Bread needs only a few things.", "500 g flour", "A little salt", "Mix everything well.", "Wait for an hour.", "Times",
              "Size", "Minutes", "small", "30", "Crust", "The hard outer part of the bread.", "A fresh loaf", "Let it cool before you cut it."]
    article = ("<h1>{}</h1><p>{}</p><ul><li>{}</li><li>{}</li></ul><ol><li>{}<li>{}</ol><table><caption>{}</caption><tr><th>{}</th><th>{}</th></tr><tr><td>{}</td><td>{}</td></tr></table>"
               "<dl><dt>{}</dt><dd>{}</dd></dl><figure><img src=x><figcaption>{}</figcaption></figure><p>{}</p>").format(*inside)
    page = ("<body><nav><ul><li><a href=/>Home</a></li><li><a href=/b>Contact</a></li></ul></nav>" + element + article + f"</{element[1:].split()[0].strip('>')}>"
            '<div class="comments"><ol class="comment-list"><li>I liked this bread very much.</li><li>Mine was too hard.</li></ol></div><footer><ul><li><a href=/i>Imprint</a></li></ul></footer>')
    found = blocks(page)
    model = html_extraction.fit([" ".join(words(i, 30)) + "." for i in range(50)])
    assert [b.text for b, own in zip(found, model.keep([found])[0]) if own] == inside


def test_sums_equal_those_over_all_segmentations():
    held = language_id.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    pieces, chance = language_id.Pieces(held), np.random.default_rng(6).uniform(1e-6, 1e-2, (len(held) + 1, 2))
    number = {piece: i for i, piece in enumerate(held)}

    def plain(word, k):
        """Log of the sum, from the last letter back."""
        after = [0] * len(word) + [10**600]
        for start in range(len(word) - 1, -1, -1):
            after[start] = sum(int(chance[number[word[start:end]], k] * 2**80) * after[end] >> 80
                               for end in range(start + 1, min(len(word), start + pieces.longest) + 1) if word[start:end] in number)
        return math.log(after[0]) - 600 * math.log(10)

    assert any(len(piece) > 7 for piece in held)
    for word in ("a", "international", "правительство", "и" * 40, "donaudampfschiffahrtsgesellschaft" * 5):
        coded = b"\x01" + word.encode()
        letters = np.frombuffer(coded + b"zz", dtype=np.uint8)[None]
        got = language_id.log_sums(pieces, letters, np.array([len(coded)]), chance)[0]
        assert got == pytest.approx([plain(coded, k) for k in (0, 1)], rel=1e-9)
