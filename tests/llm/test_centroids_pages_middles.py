"""Clustering, page texts and fill-in-the-middle examples against plain versions, on small made-up rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from formcast.llm import centroids, fill_in_middle, main_text

SETTINGS = centroids.Settings(clusters=5, rounds=3, dimensions=4)


def plain_clusters(rows, settings):
    """(cluster, squared distance) of each vector by comparing all with all, and the centroids."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"{settings.seed}:{r[0]}".encode()).hexdigest(), r[1]))
    vectors = np.array([r[1] for r in rows])
    middle = np.array([r[1] for r in order[: settings.clusters]])
    for i in range(settings.rounds + 1):
        apart = ((vectors[:, None] - middle[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if i < settings.rounds:
            middle = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else middle[c] for c in range(len(middle))])
    return nearest, apart.min(axis=1), middle


@pytest.mark.parametrize("spread", [2, 40])
def test_clusters_equal_those_of_all_comparisons(spark, spread):
    rng = np.random.default_rng(spread)
    whole = [(i, v) for i, v in enumerate(rng.integers(-spread, spread, (400, 4)).tolist())]
    whole += [(400 + i, whole[0][1]) for i in range(200)]  # a third of the rows are copies
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 2.0, 3.0]), (903, [1.0, float("nan"), 2.0, 3.0]), (904, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, [x / 64 for x in v], "x") for i, v in whole] + [(i, v, "x") for i, v in odd], "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster(table.repartition(3), SETTINGS)
    nearest, distance, middle = plain_clusters(whole, SETTINGS)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found.members.collect()) == [(i, c, d) for (i, _), c, d in zip(whole, nearest, distance, strict=True)]
    assert [r.centroid for r in found.clusters.orderBy("cluster").collect()] == middle.tolist()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 4), (2, [0.5] * 4)], "vec_id long, embedding array<float>")
    assert {(r.cluster, r.distance) for r in centroids.cluster(table, SETTINGS).members.collect()} == {(0, 0)}
    assert centroids.cluster(table.limit(1), SETTINGS).members.count() == 1
    assert centroids.cluster(table.where("false"), SETTINGS).members.count() == 0


def test_minimum_cut_against_all_labellings():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(2, 7)
        costs = [rng.randint(-9, 9) for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.randint(0, 6)) for _ in range(rng.randint(0, 9))]

        def cut(sides, costs=costs, edges=edges):
            ties = sum(abs(c) for c, side in zip(costs, sides, strict=True) if (c > 0) != side and c)
            return ties + sum(c for a, b, c in edges if sides[a] != sides[b])

        labellings = list(itertools.product([False, True], repeat=n))
        least = min(map(cut, labellings))
        wanted = list(min((s for s in labellings if cut(s) == least), key=sum))
        assert main_text.minimum_cut(costs, edges) == main_text.source_side(costs, edges) == wanted


# The pages below are made up for the tests.
SENTENCE = "Some words in a row that make up a sentence of the article. "


def test_page_texts(spark):
    inside = f"<h1>A &amp; B</h1><p>{SENTENCE * 2}<b>bold</b>ly&nbsp; <br>\n said.<p>Short.<ul><li>one</li><li>two</li></ul><p>{SENTENCE}"
    wanted = f"A & B\n{(SENTENCE * 2)}boldly said.\nShort.\none\ntwo\n{SENTENCE.strip()}"
    around = [
        ("<nav><ul><li><a href='/'>Home</a></li></ul></nav>", f"<footer>{SENTENCE}</footer>"),
        ("<header><h2>The site</h2></header><!-- <p>gone</p> --><script>a='<p>gone</p>'</script>", f"<section class='comments'><p>{SENTENCE * 3}</p></section>"),
        (f"<div id=cookie-notice><p>{SENTENCE}</div><form><label>Name</label><input></form>", f"<aside>{SENTENCE}</aside><div class='ad big'>{SENTENCE}</div>"),
    ]
    pages = [(i, f"<!DOCTYPE html><html><head><title>T</title><body>{a}<article>{inside}</article>{b}", "x") for i, (a, b) in enumerate(around)]
    pages += [(10, None, "x"), (11, "", "x"), (12, "<nav>only a menu</nav>", "x"), (13, "<" * 1000, "x"), (0, pages[0][1], "x")]
    table = spark.createDataFrame(pages, "page_id long, html string, text string")
    found = sorted((r.page_id, r.text) for r in main_text.extract(table).collect())
    assert found[:4] == [(0, wanted), (0, wanted), (1, wanted), (2, wanted)]
    assert [t for i, t in found if 10 <= i <= 12] == ["", "", ""]
    assert main_text.extract(table.where("false")).count() == 0


def test_pages_without_telling_elements():
    menu = "".join(f"<li><a href='/{i}'>Item {i}</a>" for i in range(8))
    page = f"<div><ul>{menu}</ul></div><div><p>{SENTENCE * 3}<p>Short.<p>{SENTENCE * 3}</div><div><a>About</a> | <a>Contact</a></div>"
    assert main_text.main_blocks(main_text.Page(page)) == [(SENTENCE * 3).strip(), "Short.", (SENTENCE * 3).strip()]


def test_broken_and_huge_markup_takes_linear_time():
    for part in ("<div>", "<a '", '<b "', "<!--", "</", "<li>a<ul>", "<p>x</p><nav>y</nav>"):
        main_text.main_blocks(main_text.Page(part * 50_000))


def test_fill_in_middle_against_lists_of_units(spark):
    long = "é word,\n𝄞 two " * 20_000
    texts = [None, "", "a", "  ", long, "has <S> inside", "a<", ">b", "<P", "x<S y>M", *(f"word {i}, other\nwörds ✓ {i}" for i in range(200))]
    rows = [*enumerate(texts), (None, "no id at all"), (4, long)]
    table = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n int")
    found = fill_in_middle.transform(table)
    parts = fill_in_middle.parts("output", "form").alias("parts")
    got = {(r.doc_id, r.n, r.form, r.output, "".join(r.parts)) for r in found.select("*", parts).collect()}
    wanted = set()
    for i, text in rows:
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
        code = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        h = [int(code[8 * j : 8 * j + 8], 16) for j in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text or "", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        wanted.add((i, len(units), form, output, text or ""))
    assert got == wanted and {w[2] for w in wanted} == {"plain", "psm", "spm"}
    assert found.where("false").count() == 0
