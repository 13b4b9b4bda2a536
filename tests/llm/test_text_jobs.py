"""The text jobs on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import chat, language, lexicon, minhash, packing, page_text, quality, tables, urls, vectors, warc
from tickwise.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "r", "st", "la", "vi", "do", "pe")]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, nulls, blanks, odd characters, repeated rows."""
    tables.prepare(spark)
    texts = [prose(i, 120) for i in range(20)]
    near = texts[0].split()
    texts += [texts[3], texts[3], " ".join(near[:-2] + ["other", "end"]), " ".join(["new"] + near), texts[1].upper()]
    texts += [None, "", " \n\t", "one", "one", "two words", "it's 's  x\n\n y<|endoftext|>z é日本 ½", "a" * 3000, prose(99, 30_000)]
    data = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x"), (None, texts[7], "x")]
    return spark.createDataFrame(data, "doc_id long, text string, key string").cache()


def test_components(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)] + [(5, None), (7, 7)]
    near: dict[int, set[int]] = {}
    for a, b in edges:
        if b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)

    def least(node: int) -> int:
        seen, todo = {node}, [node]
        while todo:
            for x in near[todo.pop()] - seen:
                seen.add(x)
                todo.append(x)
        return min(seen)

    df = spark.createDataFrame(edges, "a long, b long").repartition(7)
    assert {r.node: r.component for r in connected_components(df).collect()} == {x: least(x) for x in near}
    assert connected_components(df.where("a < 0")).count() == 0


def test_encoding_equals_the_library(docs):
    library = Tokenizer.from_file(TOKENIZER)
    name = lexicon.build_lexicon(docs, TOKENIZER, size=50)
    for row in lexicon.decode(lexicon.encode(docs.select("doc_id", "text", F.col("text").alias("ids_of")), TOKENIZER, name), TOKENIZER).join(docs.select("doc_id", F.col("text").alias("source")), "doc_id").collect():
        ids = library.encode(row.source or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_lexicon_finds_exactly_its_words():
    words = {w: [i, i + 1][: 1 + i % 2] for i, w in enumerate(["a", "ab", "abs", "tabs", "tab", "é", "日本", "cabs"])}
    found = lexicon.Lexicon.compile(words)
    for w in [*words, "t", "absx", "x", "日"]:
        chars = np.frombuffer(w.encode("utf-32-le"), np.uint32)
        place = found.places(chars, np.array([0]), np.array([len(chars)]))[0]
        assert (found.ids[found.starts[place] : found.starts[place + 1]].tolist() if place >= 0 else None) == words.get(w)


def test_packing_covers_every_token(docs):
    library = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), TOKENIZER).collect()
    for doc_id, text in ((r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [i for r in own for i in np.frombuffer(r.tokens, "<u4").tolist()] == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 and r.offset == 0 for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)


def brute_force_groups(texts: dict[int, str | None], words: int) -> dict[int, int]:
    sets = {}
    for k, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[k] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {k: k for k in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_equal_brute_force(docs, words):
    found = minhash.near_duplicates(docs, shingle_words=words).collect()
    expected = brute_force_groups({r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}, words)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert len(found) == docs.count() and all(r.kept for r in found if r.doc_id is None)
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_large_sets_are_ranked_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    counts = np.array([3000, 0, 5, 900, 1])
    elements = rng.integers(0, 1 << 63, counts.sum()).astype(np.uint64)
    whole = minhash.super_minhash(elements, counts, 256)
    monkeypatch.setattr(minhash, "RANKED_SHINGLES", 700)
    assert (minhash.super_minhash(elements, counts, 256) == whole).all()


def test_crowded_bucket_loses_no_link(spark, monkeypatch):
    """A chain of slowly changing texts: most pairs aren't similar, yet all are one group."""
    monkeypatch.setattr(minhash, "BUCKET_TEXTS", 7)
    base = prose(5, 400).split()
    texts = {i: " ".join(f"new{j}" if j < 6 * i else w for j, w in enumerate(base)) for i in range(40)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(df, shingle_words=4).collect()}
    assert found == brute_force_groups(texts, 4)


def test_one_row_of_a_group_stays(docs):
    kept = minhash.keep_distinct(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sum(t == prose(5, 120) for t in texts) == 1 and sum(t == prose(3, 120) for t in texts) == 1 and texts.count("one") == 1
    assert sum(t is None or not t.strip() for t in texts) == 3


def test_quality_counts_and_forest(spark, docs):
    assert quality.count_text("a b c a b c d\nx\nx\n\n") == (9, 9, 0, 1, 6)
    assert quality.count_text(None) == quality.count_text(" ") == (0, 0, 0, 0, 0)
    good, bad = [prose(i, 100) for i in range(300)], [prose(i, 100).replace(" ", "### ") for i in range(40)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality")).where("doc_id % 2 = 0")
    forest = quality.fitted(df, labels)
    judged = {r.doc_id: r.kept for r in quality.judge(df, forest).collect()}
    assert all(judged[i] for i in range(300)) and not any(judged[i] for i in range(300, 340))
    assert quality.fitted(df, labels.where("false")) is None
    assert quality.keep_good(docs, forest).columns == docs.columns


def test_rare_kind_of_bad_text_is_rejected(spark):
    """Made-up junk: most of it has symbols; a few texts have glued words instead."""
    good, symbols = [prose(i, 100) for i in range(600)], [prose(i, 100).replace(" ", "### ") for i in range(60)]
    glued = [re.sub(r"(\w+) (\w+) (\w+)", r"\1\2\3", prose(i, 300)) for i in range(12)]
    df = spark.createDataFrame(list(enumerate(good + symbols + glued)), "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") < 600).cast("int").alias("quality")).where("doc_id % 3 = 0")
    kept = {r.doc_id for r in quality.judge(df, quality.fitted(df, labels)).where("kept").collect()}
    assert not kept & set(range(600, 672)) and len(kept) >= 597


def test_language_of_held_out_texts(spark, data_dir):
    docs = tables.read(spark, f"{data_dir}/sf0.01", "documents")
    found = language.identify(docs, language.train(docs.where(~language.held_out()))).join(docs.where(language.held_out()), "doc_id").where("n_chars > 50")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, language.train(docs)).collect()} == {("und", 0.0)}


def test_texts_in_no_learned_language_are_dropped(spark, data_dir):
    """Besides the table's own texts: two languages that it doesn't hold, and made-up gibberish."""
    docs = tables.read(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "text")
    rng = random.Random(4)
    others = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(80)),
    ]
    rows = docs.union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(others)], docs.schema))
    trees = language.train(tables.read(spark, f"{data_dir}/sf0.01", "documents").where(~language.held_out()))
    kept = {r.doc_id for r in language.keep_known(rows, trees).collect()}
    assert kept == {r.doc_id for r in docs.collect() if re.search(r"[^\W\d_]", r.text or "")}


def test_training_reads_beyond_a_shared_beginning(spark):
    """Made-up texts of two languages that begin with the same long notice."""
    notice = prose(1, 700)
    own = {"x": lambda i: prose(100 + i, 200)[::-1], "y": lambda i: prose(200 + i, 200).translate(str.maketrans("aeiou", "zqwjh"))}
    df = spark.createDataFrame([(k, f"{notice} {make(i)}") for k, make in own.items() for i in range(20)], "lang string, text string")
    trees = language.train(df)
    assert language.predict([own["x"](50), own["y"](50)], trees)[0] == ["x", "y"]


def test_code_length_is_the_sum_over_bytes():
    trees = language.ContextTrees({"a": [b"abcabcabd" * 5], "b": [b"xyzzy abc" * 5]})
    text = b"abcabq xyz\xff abd"
    padded = b"\0\0\0" + text
    single = sum(trees.cost(np.array([int.from_bytes(padded[i : i + 4], "big")]))[:, 0].astype(float) for i in range(len(text)))
    np.testing.assert_allclose(trees.code_lengths([b"ab", text, b""], *trees.table())[1], single, rtol=1e-5)


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    rows = np.concatenate([base, base[:20] + rng.normal(size=(20, 8)) * 0.1, base[:5] * 3, base[:5]])
    data = [(i, v.tolist()) for i, v in enumerate(rows)]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    odd = [(200, None), (201, []), (202, [0.0] * 8), (203, [float("nan")] * 8), (204, [1.0, 2.0]), (205, [None] * 8)]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")).collect()}
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        group = np.array([group[near[i]].min() for i in range(len(rows))])
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_snapshots_collapse(spark):
    """Made-up chat turns: snapshots of one talk, a copy, another branch and odd rows."""
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|end|>"), (None, None)]
    logs = {1: talk[:1], 2: talk[:3], 3: talk, 4: talk, 5: [*talk[:2], ("user", "else")], 6: [("user", None)], 7: [("user", "")]}
    data = [(c, i, r, t) for c, turns in logs.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame([*data, data[-1], (None, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    for part_turns in (256, 2):
        found = chat.maximal_conversations(df, part_turns).orderBy("conv_id", "part").collect()
        assert {r.conv_id for r in found} == {3, 5, 6, 7}
        text = "".join(r.text for r in found if r.conv_id == 3)
        assert text == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nbye < |end|><|end|>\n<|unknown|>\n<|end|>\n"


def test_url_decisions_reach_aliases(spark):
    pages = [
        (1, "https://a.example.com/en/1", None), (2, "http://WWW.example.com/en/1?x#y", ""), (3, "no url", None), (4, None, None),
        (5, "https://b.org/x/1", '<link rel="canonical" href="https://c.net/es/2">'), (6, "https://d.org/", "<meta http-equiv=refresh content='0; url=//b.org/x/1'>"),
        (7, "http://b.org/x/2", "<link href='1' rel=canonical><!-- <link rel=canonical href=/no> -->"), (8, "https://e.org/y", "<p>"), (9, "https://mycom/", None),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in urls.judge_urls(df, urls.page_links(df)).collect()}
    assert {k: r.verdict for k, r in found.items()} == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "block", 6: "block", 7: "block", 8: "allow", 9: "allow"}
    assert (found[2].host, found[2].path, found[2].rule) == ("www.example.com", "/en/1", "www.example.com/en/") and found[5].rule is None and found[3].host == ""


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    pages = [(i, f"http://h{i % 4}.org/{i % 7}", f"<p>{i % 9} é") for i in range(40)] + [(50, None, None), (51, "http://h.org", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = warc.write_archives(df, str(tmp_path))
    index = warc.write_index(captures, str(tmp_path))
    records = {int(r.id): r for r in warc.read_records(warc.look_up(df.select("url", F.col("page_id").alias("id")), index)).collect()}
    first = {html: min(p for p, _, h in pages if h == html) for _, _, html in pages}
    assert len(records) == len(pages)
    for page, _, html in pages:
        assert records[page].payload_digest == warc.digest((html or "").encode())
        assert records[page].payload == ((html or "").encode() if first[html] == page else None)
    wanted = spark.createDataFrame([("http://h1.org/1", None), ("http://absent.org/", None)], "url string, id string")
    assert {int(r.id) for r in warc.look_up(wanted, index).collect()} == {p for p, u, _ in pages if u == "http://h1.org/1"}


def test_captures_of_one_url_span_files(spark, tmp_path):
    """Each page of a popular URL is looked for in its own file only."""
    pages = spark.range(300).selectExpr("id as page_id", "'http://a.org/' as url", "cast(id as string) as html")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small ranges apart
    try:
        captures = warc.write_archives(pages, str(tmp_path))
        index = warc.write_index(captures, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert index.count() > 1 and index.select("first_key").distinct().count() == 1
    found = warc.look_up(pages.selectExpr("url", "cast(page_id as string) as id"), index).collect()
    assert sorted(int(r.id) for r in found) == list(range(300))
    everything = warc.look_up(pages.limit(1).selectExpr("url", "cast(null as string) as id"), index)
    assert everything.count() == 300


def test_every_page_is_archived_once(spark, tmp_path):
    """Also pages without an id whose URL others share, copies, and repeated rows."""
    pages = [(1, "http://a.org/", "<p>one"), (None, "http://a.org/", "<p>null"), (None, "http://a.org/", "<p>one"), (2, "http://a.org/", "<p>one"), (3, None, None), (3, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in warc.archived_pages(spark, str(tmp_path)).collect()]
    expected = [(p, len(h or ""), warc.digest((h or "").encode()), 1 if p == 2 else None) for p, _, h in pages]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_main_text_of_unseen_layouts():
    """Layouts that aren't among the labelled ones."""
    model = page_text.trained()
    body = "<h1>Title &amp; more</h1><p>First   part <b>bo</b>ld.<p>Second<br>part<p>Of."
    expected = "Title & more First part bold. Second part Of."
    around = [
        "<html><head><title>t</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>{}<footer>c</footer>".format("<article>" + body + "</article>"),
        "<body><header><p>Site name</p></header><main>" + body + "<aside>More to read</aside><section class='comments'><p>Nice post, thank you all for this</p></section></main><form>Name</form>",
        "<body><div class='cookie-banner'><p>We use cookies here</p></div><article>" + body + "<div class=advert>Buy this now</div></article><div id=comments><p>I do not agree with it at all</p></div>",
    ]
    assert model.extract(around) == [expected] * 3
    assert model.extract([None, "", "<", "<!-- open", "<script>x"])[:2] == ["", ""]
    assert model.extract(["<div>" * 3000 + "x"]) is not None


def test_text_after_an_empty_drawing_stays():
    page = "<body><article><h1>Title of it</h1><p>First part {}of a sentence.</p><p>The second part comes after it.</p></article></body>"
    drawings = ["<svg class='icon' />", "<svg/>", '<svg alt="a > b"/>', "<MATH />", "<svg><path d='M0'/></svg>", '<svg alt="/>">no text</svg>']
    expected = "Title of it First part of a sentence. The second part comes after it."
    assert page_text.trained().extract([page.format(d) for d in drawings]) == [expected] * len(drawings)


@pytest.mark.parametrize("layout", [
    '<div id="mw-content-text" class="mw-body-content">{}</div>',
    "<header>Town news</header>{}<footer>All rights reserved</footer>",
    "{}",
    "<nav><a href=/>Home</a> <a href=/b>About</a></nav>{}<div class='comments'><p>Nice text, thanks for it</p></div>",
    '<div class="zq-top"><a href=/>Home</a></div><div class="zq-grid"><div class="zq-cell">{}</div></div><div class="zq-end"><a href=/x>Imprint</a></div>',
    "<table><tr><td><a href=/>Home</a></td><td>{}</td></tr></table>",
    '<div id="post-4711" class="hentry type-post">{}<div class="share"><a href=/s>Share</a></div></div><div class="widget-area sidebar"><p>About the author of this page</p></div>',
])
def test_plain_layouts_keep_their_text(layout):
    """Articles without a telling element or name around them; none of these layouts is a labelled one."""
    said = ["The river in spring", "Water rises when the snow melts in the hills above the town.", "It falls.", "By June the banks are dry again and the boats lie on the sand."]
    article = f"<h1>{said[0]}</h1>" + "".join(f"<p>{x}</p>" for x in said[1:])
    assert page_text.trained().extract([f"<html><body>{layout.format(article)}</body></html>"]) == [" ".join(said)]


def test_marginals_equal_an_enumeration():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 9):
        parent = np.array([-1, *(int(rng.integers(0, i)) for i in range(1, n))])
        depth = np.zeros(n, int)
        for i in range(1, n):
            depth[i] = depth[parent[i]] + 1
        score, pair = rng.normal(size=n), rng.normal(size=(2, 2))
        chance, joint = np.zeros(n), np.zeros((2, 2))
        total = 0.0
        for states in np.ndindex(*[2] * n):
            state = np.array(states)
            links = [(state[parent[i]], state[i]) for i in range(1, n)]
            weight = np.exp(score @ state + sum(pair[x] for x in links))
            total += weight
            chance += weight * state
            for x in links:
                joint[x] += weight
        found = page_text.marginals(parent, depth, score, pair)
        assert np.allclose(found[0], chance / total) and np.allclose(found[1], joint / total)


def test_any_text_with_letters_gets_a_language():
    """Also one in a language that wasn't learned; it is only told apart by how it reads."""
    samples = {x: [prose(i, 80).replace("a", x).encode() for i in range(12)] for x in "ae"}
    trees = language.ContextTrees(samples)
    trees.limit = language.calibrated_limit(samples)
    names, scores, near = language.predict([prose(50, 60), "\u4e2d\u6587\u5b57\u7b26" * 80, "123 456", None], trees)
    assert names[0] == "a" and names[1] in "ae" and names[2:] == ["und", "und"]
    assert near.tolist() == [True, False, False, False] and (scores[2:] == 0).all()


def test_buckets_hold_one_length_each(spark, docs, tmp_path):
    sequences = packing.pack(docs, TOKENIZER).cache()
    back = packing.bucketed(sequences, f"{tmp_path}/buckets")
    assert back.dtypes == sequences.dtypes
    assert sorted(map(tuple, back.select("sequence_id", "length", "tokens").collect())) == sorted(map(tuple, sequences.select("sequence_id", "length", "tokens").collect()))
    for folder in tmp_path.glob("buckets/length=*"):
        lengths = {len(r.tokens) // 4 for r in spark.read.parquet(str(folder)).select("tokens").collect()}
        assert lengths == {int(folder.name.partition("=")[2])}
