"""Text operators against brute force and exact round trips, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smogline.llm import conversations, decontamination, jaccard_join, language, mixing, neighbours, pages, quality, sharding

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label string, node int"


def _text(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made up: near copies, copies, repeated rows, a very long text, nulls, and columns named like internal ones."""
    rng = random.Random(5)
    base = [_text(rng, n) for n in (3, 5, 40, 80, 200)]
    texts = [*base, None, "", " \n\t", "one", "one", _text(rng, 30_000)]
    for t in base[2:]:
        for _ in range(12):
            words = t.split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = _text(rng, 1)
            texts.append(" ".join(words))
    out = [(i, t, "en", rng.choice(["a", "b", "é", None]), len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return [*out, out[2], out[5], (None, base[3], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_ngrams", [1_000_000, 150])
def test_jaccard_components_equal_brute_force(docs, rows, block_ngrams):
    sets = [_shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    want = []
    for i, r in enumerate(rows):
        ids = [q[0] for j, q in enumerate(rows) if find(j) == find(i) and q[0] is not None]
        want.append((r[0], len(sets[i]), min(ids, default=None)))
    got = jaccard_join.jaccard_components(docs, block_ngrams=block_ngrams)
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in got.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_one_document_of_each_component_stays(docs, rows):
    kept = jaccard_join.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    blank = sum(not (r[1] or "").split() for r in rows)
    groups = {r.group_key for r in jaccard_join.jaccard_components(docs).collect() if r.group_key is not None}
    assert kept.count() == blank + len(groups)


def test_mix_comes_near_its_targets(docs, rows):
    placed, pieces = mixing.mix_sources(docs, block_words=8)
    got = mixing.words_taken(placed, pieces).toPandas()
    assert len(got) == len(rows) and got["size"].sum() == sum(len((r[1] or "").split()) for r in rows)
    by = got.groupby("source_no").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by.taken - by.target) <= 16).all()
    assert (got.taken <= 2 * got["size"]).all()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_large_draws_follow_the_same_distribution():
    rng = np.random.default_rng(1)
    for have, rest, n in ((30, 50, 20), (50, 30, 60), (5, 5, 5)):
        found = [mixing.without_replacement(rng, have, rest, n, direct=1) for _ in range(20_000)]
        want = rng.hypergeometric(have, rest, n, 20_000)
        assert abs(np.mean(found) - want.mean()) < 0.05 and abs(np.std(found) - want.std()) < 0.05
    have, rest, n = 3 * 10**12, 10**12, 2 * 10**12
    found = np.array([mixing.without_replacement(rng, have, rest, n) for _ in range(300)]) - n * 3 // 4
    spread = (n * 0.75 * 0.25 * 0.5) ** 0.5
    assert abs(found.mean()) < 0.3 * spread and 0.8 < found.std() / spread < 1.2


def test_excess_of_full_sources_is_shared_again():
    assert mixing.targets([10, 100, 100], [3, 1, 2], 210, 2) == pytest.approx([20, 190 / 3, 380 / 3])


def test_shards_are_even_and_numbered_without_gaps(docs, rows):
    got = sharding.shard_documents(docs, shards=5).toPandas()
    assert len(got) == len(rows) and set(got.shard) <= set(range(5))
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    texts = got.groupby("text_crc32").agg(shards=("shard", "nunique"), size=("size", "sum"))
    assert (texts[texts.shards > 1]["size"] > got["size"].sum() / 5).all()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_equal_texts_share_a_shard(spark, data_root, scale):
    got = sharding.document_shards(spark, f"{data_root}/{scale}").toPandas()
    shard = got["size"].sum() / sharding.SHARDS
    texts = got.groupby("text_crc32").agg(shards=("shard", "nunique"), size=("size", "sum"))
    assert texts[texts["size"] <= shard].shards.max() == 1
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == sharding.SHARDS and abs(sizes - shard).max() <= 0.02 * shard


def test_conversations_read_back_exactly(spark):
    hostile = "\\<turn user></turn>\n\\"
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", hostile), (2, 0, "user", "hi"), (2, 1, "assistant", None), (3, 0, None, hostile)]
    got = {r.conv_id: r for r in conversations.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in mine if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_shared_turns_are_written_once(spark):
    turns = [(c, t, "user", f"shared {t}" if t < 2 else f"own {c}") for c in range(3) for t in range(3)]
    keyed = conversations.conversation_keys(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    (pack,) = conversations.pack_conversations(keyed).collect()
    assert pack.text.count("shared 0") == pack.text.count("shared 1") == 1 and len(pack.segments) == 5
    assert len({s.position for s in pack.segments[2:]}) == 1


def test_template_windows_need_consistent_values():
    item = "A farmer has 12 apples and gives 12 of them to Maria who lives near the old mill"
    index = decontamination.BenchmarkIndex([(7, item)])
    other = item.replace("12", "15").replace("Maria", "Peter")
    texts = [item, other, other.replace("15 of", "16 of"), None, "", "nothing of the kind"]
    import pyarrow as pa

    assert {(r[0], r[5]) for r in index.leaks(pa.array(texts))} == {(0, True), (1, False)}


def test_verbatim_windows_count_beside_a_changed_value():
    """Made up: a long passage that says 12 twice, copied with one of them changed."""
    words = _text(random.Random(8), 59).split()
    words[10] = words[40] = "12"
    copied = [*words[:40], "13", *words[41:]]
    index = decontamination.BenchmarkIndex([(7, " ".join(words))])
    assert index.leaks(pa.array([" ".join(copied)])) == [(0, 7, 58, 59, 0, True)]


def test_names_that_open_sentences_may_change():
    item = "Tom has 12 apples. Tom gives 5 to Ann. How many apples does Tom have left?"
    index = decontamination.BenchmarkIndex([(7, item)])
    texts = [item.replace("Tom", "Eva"), item.replace("Tom", "Eva", 1)]
    assert {(r[0], r[2], r[5]) for r in index.leaks(pa.array(texts))} == {(0, 16, False), (1, 15, True)}


def test_page_text_without_template(spark):
    page = "<nav>Menu</nav><div>Site of birds</div><p>{}</p><p>A &amp;  b</p><div class='comments'>me too</div>"
    html = [(1, "http://x.org/a/1", page.format("Owls")), (2, "http://x.org/a/2", page.format("Larks").replace("A &amp;  b", "C")), (3, None, None)]
    html.append((4, "http://y.org/", "<p>out<article><h1>T</h1><p>one<p>two</article>"))
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(html, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[3] == "" and got[4] == "T\none\ntwo"
    assert "Menu" not in got[1] and "me too" not in got[1] and "Owls\nA & b" in got[1]


def test_missing_end_tags_and_hidden_elements():
    """Made up: notices and lists that are never closed, and the word hidden inside a value."""
    for html, want in (
        ('<p class="notice">Old browser<p>Article one<p>Article two', ["Article one", "Article two"]),
        ("<ul><li class=ad>Buy<li>one<ul><li>inner</ul><li>two</ul>after", ["one", "inner", "two", "after"]),
        ('<p title="the hidden gem">kept</p><p hidden>gone</p><p aria-hidden="true">gone</p><p hidden="">gone</p>end', ["kept", "end"]),
        ("<table><tr><td class=promo>x<td>a<tr><td>b</table><div class=menu><p>m</div>c", ["a", "b", "c"]),
        ("<dl><dt class=widget>x<dd>y</dl><nav><p>n</nav>z", ["y", "z"]),
    ):
        assert pages.page_lines(html)[0] == want
    assert pages.page_lines("<h1>Site</h1><article><h2>Title <b>x</b></h2>text<p>more</article>")[1] == [0, 2, 1, 1]


def _main_texts(spark, htmls):
    rows = [(i, f"http://x.org/{i}", h) for i, h in enumerate(htmls)]
    pages_ = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    return [r.text.split("\n") for r in pages.extract_main_text(pages_).orderBy("page_id").collect()]


def _divs(lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def test_alignment_is_a_longest_common_subsequence(monkeypatch):
    assert pages.shared_lines(["menu", "home", "foot", "new 1", "new 2"], ["new 1", "new 2", "menu", "home", "foot"]) == {0, 1, 2}
    assert pages.shared_lines(["a", "b", "x", "c", "n", "m"], ["n", "m", "a", "y", "b", "c"]) == {0, 1, 3}
    rng = random.Random(4)
    for bits in (1 << 28, 6):
        monkeypatch.setattr(pages, "TABLE_BITS", bits)
        for _ in range(200):
            a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 12))] for _ in range(2))
            best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
            for i, x in enumerate(a):
                for j, y in enumerate(b):
                    best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
            found = [a[i] for i in sorted(pages.shared_lines(a, b))]
            rest = iter(b)
            assert len(found) == best[-1][-1] and all(x in rest for x in found)


def test_stubs_and_short_articles_show_the_template(spark):
    menu = [f"menu {i}" for i in range(10)]
    article = [f"sentence {i} of the article" for i in range(20)]
    assert _main_texts(spark, [_divs(menu + article), _divs([*menu, "stub"])]) == [article, ["stub"]]
    short = [[f"title {i}", f"text {i}"] for i in range(3)]
    assert _main_texts(spark, [_divs(menu + own) for own in short]) == short
    copies = [_divs(menu + article), _divs(menu + article), _divs([*menu, "one", "two", "three"])]
    assert _main_texts(spark, copies) == [article, article, ["one", "two", "three"]]


def test_article_elements_do_not_overrule_the_comparison(spark):
    html = "<div>Site</div><div>Main text {0}</div><div>More text {0}</div><article><p>Teaser {0}</p><p>All rights reserved</p></article>"
    want = [[f"Main text {i}", f"More text {i}", f"Teaser {i}"] for i in range(3)]
    assert _main_texts(spark, [html.format(i) for i in range(3)]) == want


def test_neighbours_recall(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 16))
    x[5] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [1.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).toPandas()
    assert got.groupby("query_id").size().to_dict() == {i: 10 for i in range(0, 600, 100)}
    hits = 0
    for q in range(0, 600, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        hits += len(set(np.argsort(far, kind="stable")[:10]) & set(got[got.query_id == q].vec_id))
    assert hits >= 54 and got[(got.query_id == 0) & (got["rank"] == 1)].vec_id.item() == 5


def test_language_and_quality_on_held_out_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held = F.pmod("doc_id", F.lit(4)) == 1
    found = language.predict(docs.filter(held), language.learn_profiles(docs.filter(~held))).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    judged = quality.score(docs, quality.train(docs, labels.filter(~held))).join(labels.filter(held), "doc_id").toPandas()
    good = (judged.quality == 1) & (judged.toxic == 0)
    assert judged[good].keep.mean() >= 0.97 and judged[~good].keep.mean() <= 0.15
