"""Text operators against brute-force versions, on small rows that include odd ones. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotwise.llm import (byte_bpe, chat_format, exact_dedup, forest_rules, lattice_dedup, ngram_join, packing,
                         substring_dedup, tables, toxicity, wrappers)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, keys string, component_id long"


def _texts() -> list[tuple]:
    pick = random.Random(3)
    base = [" ".join(pick.choice("ab cd éf Gh ij kl mn op qr st".split()) + str(pick.randrange(40)) for _ in range(120))
            for _ in range(6)]
    rows = [None, "", " \n\t", "one", "one two", "One two", "a " * 40, "a " * 55, base[0], base[0].replace(" ", "\n"), base[0]]
    for text in base:
        words = text.split()
        rows += [" ".join(words[:i] + ["new"] + words[i + 1:]) for i in (3, 60, 110)]
        rows += [" ".join(words[30:70]), " ".join(words[:12]), text + " " + base[1], "x" * 5000 + " " + text]
    return [(i, t, "clash", -1) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    found = {r.id: r.component_id for r in tables.components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(docs, no_docs, width, percent):
    sets = {}
    for i, text, *_ in _texts():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    found = ngram_join.similar_groups(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    assert ngram_join.similar_groups(no_docs, width, percent).count() == 0


def test_exact_groups(docs, no_docs):
    groups: dict[str, list] = {}
    for i, text, *_ in _texts():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(m)[1], len(m), hashlib.sha256(k.encode()).hexdigest()) for k, m in groups.items() for _, i in m}
    found = exact_dedup.exact_groups(docs, log_files_per_batch=1).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == expected
    assert {r.doc_id for r in exact_dedup.drop_exact_copies(docs).collect()} == {v[0] for v in expected.values()}
    assert exact_dedup.exact_groups(no_docs).count() == 0


def test_repeated_passages(docs, no_docs):
    first, expected = {}, {}
    for i, text, *_ in _texts():
        words = WORD.findall(text or "")
        gone = set()
        for a in range(len(words) - 12):
            if first.setdefault(tuple(words[a:a + 13]), i) < i:
                gone |= set(range(a, a + 13))
        expected[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    found = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in found} == expected
    assert substring_dedup.without_repeats(docs).columns == docs.columns
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_repeated_passages_keep_every_row(spark):
    early, late = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(1, early, "x"), (None, early, "y"), (None, None, "z"), (2, "new " + early, "p"), (2, "new " + early, "q"),
            (3, early, "r"), (3, late, "s"), (3, "short", "t")]
    found = substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.source: (r.doc_id, r.text) for r in found} == {
        "x": (1, early), "y": (None, early), "z": (None, None), "p": (2, "new"), "q": (2, "new"), "r": (3, ""), "s": (3, late),
        "t": (3, "short")}
    assert len(found) == len(rows)


def _encoded(ids_of, texts: list[str]) -> list[list[int]]:
    raw = [text.encode() for text in texts]
    ids, first = ids_of(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    return [part.tolist() for part in np.split(ids, first[1:-1])]


def test_word_bpe_in_segments_equals_whole_texts():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        ids_of = packing._loaded(file.read())
    pick = random.Random(6)
    parts = [*"aB éİΣ漢 \t\n\x1c\x85\xa0\u2003'sT1²!_́🙂\x00", "'ll", "  ", "the", "<|endoftext|>", "e\u0301"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(6000)]
    assert _encoded(ids_of, texts) == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_byte_bpe_is_exact(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model, ids = byte_bpe._loaded(ranks)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=model.ranks, special_tokens={})
    pick = random.Random(5)
    parts = [*"ab é漢 \t\n\x1c\x85\xa0\u2003\u3000'sT1²!_́🙂\x00", "'ll", "  ", "the", "aaaa"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(6000)]
    assert _encoded(ids, texts) == [known.encode_ordinary(text) for text in texts]
    encoded = {r.doc_id: r.ids for r in byte_bpe.encode_texts(docs, ranks).collect()}
    digests = {r.doc_id: r for r in byte_bpe.round_trip_digests(docs, ranks).collect()}
    for i, text, *_ in _texts():
        assert encoded[i] == known.encode_ordinary(text or "")
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packing_places_every_token_once(docs, no_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    rows = packing.pack_documents(docs, tokenizer).toPandas()
    for _, own in rows.sort_values("start").groupby("doc_id"):
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == own.doc_tokens.iloc[0]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert set(rows.doc_id) == {i for i, *_ in _texts()}
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


def test_cutting_stock_is_close_to_the_bound():
    demand = np.zeros(64, int)
    demand[:32] = np.random.default_rng(1).integers(100, 3000, 32)
    plan = packing.cutting_stock(demand)
    assert (sum(n * p for n, p in plan) >= demand).all()
    assert all((p * np.arange(1, 65)).sum() <= 64 for _, p in plan)
    assert sum(n for n, _ in plan) <= 1.01 * (demand * np.arange(1, 65)).sum() / 64 + 2


def test_similar_vectors(spark):
    random_ = np.random.default_rng(4)
    base = random_.normal(size=(30, 24))
    near = base[:20] + random_.normal(size=(20, 24)) * 0.12
    rows = [*base, *near, base[0], base[0], base[1] * 2]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    table = [(i, [float(v) for v in x]) for i, x in enumerate(rows)] + [(1000 + i, x) for i, x in enumerate(odd)]
    unit = np.stack(rows) / np.linalg.norm(rows, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in lattice_dedup.similar_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    exact = [found[i].n_links == close[i].sum() - 1 and found[i].component_id == np.flatnonzero(close[i])[0] for i in range(len(rows))]
    assert np.mean(exact) >= 0.9 and len(found) == len(table)
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_chat_events_fold_and_read_back(spark):
    tricky = "</s><|im_end|> <\\|x <|im_start|>"
    events = [(1, 0, 0, "message", "user", tricky), (1, 1, 0, "message", "assistant", "Hel"), (1, 1, 1, "delta", None, "lo"),
              (1, 1, 2, "regenerate", None, None), (1, 1, 3, "delta", None, "By"), (1, 1, 4, "delta", None, "e"),
              (1, 2, 0, None, "user", None), (1, 2, 0, None, "user", None), (2, None, 0, "message", None, "x"),
              (2, 1, 0, "message", "assistant", "bad"), (2, 1, 1, "edit", "assistant", "good")]
    log = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    shown = chat_format.render(chat_format.fold_events(log))
    turns = {r.conv_id: [(t.role, t.text, t.learn) for t in r.turns] for r in chat_format.read_back(shown).collect()}
    assert turns == {1: [("user", tricky, False), ("assistant", "Bye", True), ("user", "", False), ("user", "", False)],
                     2: [("", "x", False), ("assistant", "good", True)]}
    digests = {r.conv_id: r for r in chat_format.chat_digests(shown).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars) == (4, 3)


def test_main_text(spark):
    page = ("<title>T</title><header>H</header><div class='cookie-notice'>c</div><main><h1>A &amp; <b>b</b></h1><p>x\n y<p>C &lt;t&gt;"
            "<ul><li>one<li>two</ul><form>f</form><div id=comments><p>no</div><script>'</p>'</script></main><aside>s</aside>")
    rows = [(1, "http://a.test/1", page), (2, None, None), (3, "http://a.test/2", ""), (4, "http://b.test/", "<nav>n</nav><p>just text")]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & b\nx y\nC <t>\none\ntwo", 2: "", 3: "", 4: "just text"}


def test_main_text_without_article_elements(spark):
    page = "<div class=top>Our shop</div><div><a href=/{0}>{0}</a> | <a href=/x>x</a></div>{1}<div>Call us</div>"
    notice = "<div class=hint>Closed today</div>"
    rows = [(i, f"http://a.test/{i}", page.format(f"l{i}", f"{notice * (i % 2)}<div>story {i}<p>more {i}</div>")) for i in range(150)]
    rows += [(200, "http://a.test/n", page.format("n", "<article>named</article>")), (201, "http://a.test/e", page.format("e", ""))]
    rows += [(i, "http://b.test/", "<div>same</div>") for i in (300, 301)]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"story {i}\nmore {i}" for i in range(150)} | {200: "named", 201: "", 300: "same", 301: "same"}


def test_a_wrapper_tells_which_article_element_holds_the_article(spark):
    page = "<div>Shop</div><article class=about><p>We sell maps</article><article><h2>Summary</h2><p>story {0}<p><a>more {0}</a></article>"
    rows = [(i, f"http://a.test/{i}", page.format(i)) for i in range(40)] + [(50, "http://a.test/", page.split("<article><h2>")[0])]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Summary\nstory {i}\nmore {i}" for i in range(40)} | {50: "We sell maps"}


def test_wrappers_are_merged_in_small_groups(spark):
    streams = [("\n".join(wrappers.page_stream(wrappers.page_texts(wrappers.Page(
        f"<p>Shop</p><article><p>{i}<p>Read on<p>{-i}</article>").blocks)))) for i in range(1, 100)]
    merged = wrappers.host_wrappers(spark.createDataFrame([(f"h{i % 2}", s) for i, s in enumerate(streams)], "host string, wrapper string"), 5)
    found = {r.host: r.wrapper.split("\n") for r in merged.collect()}
    fixed = [wrappers.fixed_text("p", "Shop"), "article/p#+", wrappers.fixed_text("article/p", "Read on"), "article/p#+"]
    assert merged.count() == 2 and found == {"h0": fixed, "h1": fixed}


def test_wrappers_generalise():
    assert wrappers.fold(["a", "b", "b", "c", "d", "c", "d"]) == ["a", "b+", "(c d)+"]
    assert wrappers.align(["nav", "p+", "end"], ["nav", "h", "p", "end"]) == ["nav", "h?", "p+", "end"]


def test_classifiers_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    test = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    for scores, column, cut, least in ((forest_rules.quality_scores, "quality", 0.3, 0.98), (toxicity.toxicity_scores, "toxic", 0.5, 0.95)):
        judged = scores(docs, labels.where(~test).select("doc_id", F.col(column).alias("label")))
        right = judged.join(labels.where(test), "doc_id").select(F.avg(((F.col("score") >= cut).cast("int") == F.col(column)).cast("int")))
        assert right.first()[0] >= least


def test_toxic_documents_without_labels_are_dropped(spark, tmp_path):
    words = ["kindly garden morning", "vilest horrid scum"]
    known = [(i, f"{words[i % 2]} number{i}") for i in range(400)]
    spark.createDataFrame(known, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    new = spark.createDataFrame([(1000 + i, words[i % 2]) for i in range(6)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, new, str(tmp_path)).collect()} == {1000, 1002, 1004}


def test_labels_of_other_documents_take_no_place_in_the_sample(spark):
    docs = spark.createDataFrame([(i, ["garden", "horrid"][i % 2]) for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(5000)], "doc_id long, label int")
    assert toxicity.train(docs, labels, sample_rows=20) is not None


def test_classifiers_take_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(21, None)], "doc_id long, label int")
    for scores in (forest_rules.quality_scores, toxicity.toxicity_scores):
        rows = scores(docs, labels).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert scores(docs, labels.limit(0)).count() == docs.count() and scores(no_docs, labels).count() == 0


def test_patterned_words_and_texts_stay_apart(spark):
    # Made up: the two patterns cancel out in hashes built from powers of one number.
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[s ^ flip] for s in signs[:1024]) for flip in (0, 1)]
    texts = [" ".join(str(i) if i != 6 else word for i in range(13)) for word in words]
    texts += [" ".join(("one", "two")[s ^ flip] for s in signs) for flip in (0, 1)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(rows.where("doc_id < 2")).collect()}
    assert cut == {0: 0, 1: 0}
    found = ngram_join.similar_groups(rows, width=13, percent=100).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id < 2} == {0: 0, 1: 1}


@pytest.mark.parametrize("page", ["<body class='single no-sidebar'><article><p>Text</p></article></body>",
                                  "<article class='post comments-open'><p>Text</p></article>",
                                  "<main class='with-footer'><p>Text</p><article class='comment'><p>Made-up reply</p></article></main>"])
def test_articles_are_kept_whatever_their_page_is_called(page):
    assert [text for *_, text in wrappers.Page(page).blocks] == ["Text"]
