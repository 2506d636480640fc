"""The text operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from finloom.llm import text as text_tools
from finloom.llm import decontaminate, exact_dedup, ftrl, jaccard, language, licences, main_text, mixing, quality, warc

DOCS = "doc_id long, text string"


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sample_texts(seed=1, n=60):
    """Random texts, their exact and near copies, and odd ones: null, empty, blank, short, long."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(draw.choice(words) for _ in range(draw.choice([1, 4, 5, 6, 9, 40, 90]))) for _ in range(n)]
    for text in draw.sample(texts, 25):
        some = text.split(" ")
        for _ in range(draw.randrange(3)):
            some[draw.randrange(len(some))] = draw.choice(words)
        texts.append(" ".join(some).upper() if draw.random() < 0.3 else "  ".join(some))
    return [*texts, None, "", " \t\n", "É é", "é É", "x " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(sample_texts())], DOCS)


def groups_by_brute_force(texts, size=5, percent=80):
    sets = {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        sets[k] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_similar_groups_match_brute_force(docs):
    found = {r.id: (r.n_shingles, r.group_id) for r in jaccard.similar_groups(docs).collect()}
    assert found == groups_by_brute_force(sample_texts())


def test_crowded_subsets_lose_no_link(spark, monkeypatch):
    """With tiny limits every shared subset counts as crowded."""
    monkeypatch.setattr(jaccard, "PAIRED", 1)
    texts = sample_texts(seed=2, n=40)
    found = jaccard.similar_groups(spark.createDataFrame([*enumerate(texts)], DOCS)).collect()
    assert {r.id: (r.n_shingles, r.group_id) for r in found} == groups_by_brute_force(texts)


def test_large_sets_on_both_sides_of_a_sketch_length(spark):
    """Sets around 1024 elements have sketches of two lengths; some pairs are just similar enough, some just not."""
    draw = random.Random(3)
    texts = []
    for size in (500, 980, 1020, 2040):
        words = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        longer = [f"w{draw.randrange(10**6)}" for _ in range(size // 4 + 10)]
        texts += [" ".join(words + longer[:more]) for more in (0, 20, size // 4 - 3, size // 4 + 9)]
        texts.append(" ".join(longer + words[:size // 3]))
    found = jaccard.similar_groups(spark.createDataFrame([*enumerate(texts)], DOCS)).collect()
    assert {r.id: (r.n_shingles, r.group_id) for r in found} == groups_by_brute_force(texts)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_keep_one_row_each(docs, keep):
    rows = exact_dedup.exact_groups(docs.union(docs.limit(3)).withColumn("keep_id", F.lit("clash")), keep=keep).collect()
    texts = sample_texts()
    ids = {}
    for k, text in enumerate(texts):
        ids.setdefault(fold(text), []).append(k)
    for row in rows:
        equal = ids[fold(texts[row.id])]
        assert row.keep_id == (min if keep == "smallest" else max)(equal)
        assert row.digest == hashlib.sha256(fold(texts[row.id]).encode()).hexdigest()
    assert sum(r.kept for r in rows) == len(ids)
    assert exact_dedup.drop_copies(docs.union(docs), keep=keep).count() == len(ids)


def test_exact_groups_with_one_shuffle_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        docs = spark.createDataFrame([(1, "a"), (2, "A"), (3, "a"), (4, "b")], DOCS)
        found = exact_dedup.exact_groups(docs).collect()
        assert sorted((r.id, r.keep_id, r.group_size, r.kept) for r in found) == [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False), (4, 4, 1, True)]
        assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == [1, 4]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_mixture_meets_its_targets(spark):
    rows = [(k, None if k % 5 == 4 else f"s{k % 5}", 10 + k % 7) for k in range(4000)]
    plan = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size int"), F.col("size"), weights=[3, 1, 2], share=1.5)
    found = plan.groupBy("doc.source").agg(F.sum("size").alias("all"), F.first("target").alias("target"),
                                           F.sum(F.col("size") * F.size("shards")).alias("taken"), F.max(F.size("shards")).alias("most")).collect()
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(r[2] for r in rows))
    for row in found:
        assert abs(row.taken - row.target) <= 16 and row.target <= 2 * row["all"] and row.most <= 2
    per_shard = [r["count"] for r in mixing.mixed_rows(plan).groupBy("shard").count().collect()]
    assert len(per_shard) == 8 and max(per_shard) < 1.3 * min(per_shard)


def test_licence_texts_match_in_any_spelling(spark):
    text = (licences.KNOWN / "MIT.txt").read_text()
    other = text.replace("<year> <copyright holders>", "2020 Somebody").upper().replace("SUBLICENSE", "SUB-LICENCE").replace("\n\n", "\n")
    rows = [(1, text), (2, text + " and more"), (3, None), (4, ""), (5, other)]
    found = licences.scan_licences(spark.createDataFrame(rows, DOCS), licences.known_licences(spark)).collect()
    assert {r.id: r.licence for r in found} == {1: "MIT", 2: None, 3: None, 4: None, 5: "MIT"}


def test_long_licences_match_with_any_line_breaks(spark):
    names = ["Apache-2.0", "Artistic-1.0-Perl", "CC0-1.0", "GFDL-1.3", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0"]
    texts = [(licences.KNOWN / f"{name}.txt").read_text() for name in names]
    forms = [lambda t: t, lambda t: " ".join(t.split()), lambda t: "\n".join(" ".join(p.split()) for p in re.split(r"\n\s*\n", t)), lambda t: t + " and more"]
    rows = [(len(names) * k + n, form(text)) for k, form in enumerate(forms) for n, text in enumerate(texts)]
    found = licences.scan_licences(spark.createDataFrame(rows, DOCS), licences.known_licences(spark)).collect()
    assert [r.licence for r in sorted(found, key=lambda r: r.id)] == names * 3 + [None] * len(names)


def test_licence_notices_end_where_the_licence_begins(spark):
    rows, names = [], ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"]
    for name in names:
        title, _, terms = (licences.KNOWN / f"{name}.txt").read_text().split("\n\n", 2)
        for head in (f"{title} Copyright (c) 2020 X ", f"{title}\n\nCopyright 2019 X\nCopyright 2020 Y, Inc. and\nothers\n\n", f"(c) 2020 X\n\n{title}\n\n",
                     f"{title}\n\nTool 2, Copyright (c) 2020 X. All rights reserved.\n\n"):
            rows += [(len(rows), head + terms), (len(rows) + 1, head + " ".join(terms.split()))]
    found = licences.scan_licences(spark.createDataFrame(rows, DOCS), licences.known_licences(spark)).collect()
    assert [r.licence for r in sorted(found, key=lambda r: r.id)] == [name for name in names for _ in range(8)]


def test_licences_with_terms_put_in_match_nothing(spark):
    """The terms are made up for the test."""
    title, _, terms = (licences.KNOWN / "MIT.txt").read_text().split("\n\n", 2)
    added = ["Commercial use is prohibited.", "Users pay a yearly fee of 100 crowns.", "You must send a postcard."]
    rows = [(k, f"{title}\n\nCopyright (c) 2020 X{gap}{more}{gap}{terms}") for k, (more, gap) in enumerate((m, g) for m in added for g in (" ", "\n\n"))]
    found = licences.scan_licences(spark.createDataFrame(rows, DOCS), licences.known_licences(spark)).collect()
    assert [r.licence for r in found] == [None] * len(rows)


def test_quality_and_language_on_held_out_rows(spark):
    draw = random.Random(3)
    good, noise = (lambda: " ".join(draw.choice("the cat sat on a mat".split()) for _ in range(30))), (lambda: " ".join(draw.choice("the cat".split()) + "!!" for _ in range(30)))
    docs = spark.createDataFrame([(k, good() if k % 3 else noise()) for k in range(300)] + [(300, None)], DOCS)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)], "doc_id long, label int")
    scores = {r.id: r.score for r in quality.quality_scores(docs, labels).collect()}
    assert len(scores) == 301 and all((scores[k] >= 0.5) == (k % 3 > 0) for k in range(200, 300))
    assert {r.score for r in ftrl.score(docs, ftrl.train(docs, labels.limit(0), quality.GRAMS, quality.SETTINGS)).collect()} == {0.5}

    tongues = {"en": "the house is on a hill".split(), "de": "das haus ist auf einem berg".split()}
    text = lambda tongue, n: " ".join(draw.choice(tongues[tongue]) for _ in range(n))
    known = spark.createDataFrame([(k, text(t, 20), t) for k, t in enumerate(["en", "de"] * 40)], DOCS + ", lang string")
    mixed = spark.createDataFrame([(1, text("en", 30) + " " + text("de", 12)), (2, None), (3, "12 !!"), (4, "")], DOCS)
    found = {r.id: r for r in language.label_languages(mixed, language.train(known)).collect()}
    assert [(s.lang, s.words) for s in found[1].spans] == [("en", 30), ("de", 12)] and found[1].lang == "en"
    assert all(found[k].lang == "und" and found[k].share == 0 for k in (2, 3, 4))


def test_letters_of_any_script_have_a_language(spark):
    words = {"dv": "ދިވެހި ރާއްޖެ", "nqo": "ߒߞߏ ߞߊ߲", "zgh": "ⵜⴰⵎⴰⵣⵉⵖⵜ ⴰⵡⴰⵍ", "ff": "𞤀𞤣𞤤𞤢𞤥 𞤆𞤵𞤤𞤢𞤪", "en": "ｆｕｌｌ ｗｉｄｔｈ", "hy": "տուն մեծ"}
    known = spark.createDataFrame([(k, f"{text} " * 9, lang) for k, (lang, text) in enumerate(words.items())], DOCS + ", lang string")
    others = spark.createDataFrame([(9, "“—” … 。 😀 １２ 12")], DOCS)
    found = language.label_languages(known.select("doc_id", "text").union(others), language.train(known)).collect()
    assert {r.id: r.lang for r in found} == {**dict(enumerate(words)), 9: "und"}


def test_edited_passages_are_found(spark):
    draw = random.Random(4)
    words = [f"v{k}" for k in range(3000)]
    items = [" ".join(draw.choice(words) for _ in range(draw.randrange(10, 60))) for _ in range(50)]
    rows = []
    for k, item in enumerate(items):
        some = item.split()
        for _ in range(len(some) // 10):
            some[draw.randrange(len(some))] = "changed"
        rows.append((k, " ".join([*draw.choices(words, k=200), *some, *draw.choices(words, k=50)])))
    clean = [(100 + k, " ".join(draw.choices(words, k=300))) for k in range(50)] + [(200, None), (201, "")]
    found = decontaminate.find_passages(spark.createDataFrame(rows + clean, DOCS), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    pairs = {(r.id, r.item_id) for r in found.collect()}
    assert pairs <= {(k, k) for k in range(50)} and len(pairs) >= 48


def test_no_passage_with_a_fifth_of_its_words_edited_is_missed(spark):
    """Words are changed, left out and put in, the first word always among them."""
    draw = random.Random(6)
    words = [f"v{k}" for k in range(3000)]
    items = [" ".join(draw.choices(words, k=size)) for size in (10, 15, 16, 17, 18, 31, 32, 33, 60) for _ in range(30)]
    rows = []
    for k, item in enumerate(items):
        some = item.split()
        for at in (0, *draw.sample(range(1, len(some)), len(some) // 5 - 1)):
            some[at] = draw.choice(["changed", "", f"{some[at]} more"])
        rows.append((k, " ".join([*draw.choices(words, k=70), *some, *draw.choices(words, k=50)])))
    found = decontaminate.find_passages(spark.createDataFrame(rows, DOCS), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert sorted((r.id, r.item_id) for r in found.collect()) == [(k, k) for k in range(len(items))]


def test_walk_keys_are_those_of_the_words_read():
    draw = np.random.default_rng(3)
    words = draw.integers(0, 1 << 62, 400).astype(np.uint64)
    for size in (3, 7, 15, 50):
        for walk in decontaminate.walks_for(size, 80):
            places = decontaminate.places_read(words, walk)
            key = np.zeros(words.size, np.uint64)
            for place in places[::-1]:
                key = (key + np.append(words, np.uint64(0))[place]) * decontaminate.KEY_STEP
            inside = places[-1] < words.size
            assert (text_tools.mix(key)[inside] == decontaminate.walk_keys(words, walk)[inside]).all()


@pytest.mark.parametrize("size", [5, 9, 10, 16, 17, 19, 20, 32, 33, 60])
def test_walks_meet_in_copies_with_evenly_edited_words(size):
    """Every fifth word is another, which leaves the shortest stretches whole."""
    draw = np.random.default_rng(size)
    met = 0
    for _ in range(300):
        item = draw.integers(0, 1 << 62, size).astype(np.uint64)
        copy = item.copy()
        copy[2::5][:size // 5] = draw.integers(0, 1 << 62, size // 5).astype(np.uint64)
        for walk in decontaminate.walks_for(size, 80):
            places = decontaminate.places_read(item, walk)
            good = (places[-1] < size) & (np.diff(places, axis=0) > 0).all(axis=0)
            if (decontaminate.walk_keys(item, walk) == decontaminate.walk_keys(copy, walk))[good].any():
                met += 1
                break
    assert met >= 297


def test_passages_that_are_short_or_in_any_script_are_found(spark):
    items = ["Who wrote Faust?", "水的沸点是多少度", "เมืองหลวงของไทยคือ", "the “old” mill — by the river’s bend — was sold", "?!"]
    texts = ["Quiz: who wrote “Faust”? Goethe.", "问题：水的沸点是多少度？一百度。", "ถาม เมืองหลวงของไทยคือ อะไร", 'It said: the "old" mill - by the river\'s bend - was sold.', "who wrote it? 水很多 ?!"]
    found = decontaminate.find_passages(spark.createDataFrame([*enumerate(texts)], DOCS), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert sorted((r.id, r.item_id, r.similarity) for r in found.collect()) == [(k, k, 1.0) for k in range(4)]


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "http://a/ b", big), (2, None, big), (3, "u", "short"), (4, "u", "short"), (5, "u", None)], "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path / "archives"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert bytes(found[2].payload).decode() == big and found[1].payload_bytes == len(big.encode())
    assert found[1].payload_digest == hashlib.sha1(big.encode()).hexdigest()
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(warc.record(1, "u", b"x" * 100, None, "d")[:-20])))


def test_main_text_leaves_boilerplate_out():
    page = ("<html><head><title>T</title><script>if(a<b)'</p>'</script></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy this now</div>"
            "<article><h1>A &amp; B</h1><p>First <b>para</b>graph\n of the text.<p>Second.</article><div class=comments><p>I liked this one very much indeed.</div>"
            "<footer>&copy; us</footer>")
    assert main_text.main_text(page) == "A & B First paragraph of the text. Second."
    assert main_text.main_text("") == ""


def test_main_text_after_elements_left_open_and_beside_marked_items():
    text = "The first paragraph of an article about rivers and the towns beside them."
    more = "A second one, which is about the bridges that were built over them later."
    for name in ("button", "select", "svg", "object", "canvas"):
        assert main_text.main_text(f"<body><article><{name} class=x><p>{text}</p><{name}>hidden</{name}><p>{more}</p></article>") == f"{text} {more}"
    for advert in ("<p class='ad'>", "<p id=sponsored>", "<ul><li class='x promo'><div>", "<table><tr><td class=ads><p>"):
        assert main_text.main_text(f"<article><p>{text}</p>{advert}Buy these shoes now, they are cheap and they last for years.</div></li></ul></td></table><p>{more}</article>") == f"{text} {more}"
    assert main_text.main_text(f"<article><table><tr><td class=header>{text}</td></tr></table></article>") == text


def test_main_text_keeps_articles_of_marked_pages():
    text = "The first paragraph of an article about rivers and the towns beside them."
    for page in (f"<body class='single has-sidebar'><article class='no-sidebar'><p>{text}</article>", f"<div class='widget'><article><p>{text}</article></div>",
                 f"<main id=search><button-group><p>{text}</p></button-group></main>", f"<article><svg/><svg class=x /><p>{text}<select-menu></select-menu></article>"):
        assert main_text.main_text(page) == text
    assert main_text.main_text(f"<article><p>{text}</article><div id=comments><article class=comment><p>I liked this one very much indeed.</article></div>") == text
    assert main_text.main_text(f"<article><p>{text}<svg><text>Axis</text></svg><button>Send</button></article>") == text


def test_minimum_cut_matches_brute_force():
    draw = random.Random(5)
    for _ in range(60):
        n = draw.randrange(1, 8)
        evidence = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [{} for _ in range(n)]
        for a, b in combinations(range(n), 2):
            if draw.random() < 0.5:
                edges[a][b] = edges[b][a] = draw.uniform(0, 2)
        cost = lambda side: sum(-min(e, 0) if s else max(e, 0) for e, s in zip(evidence, side)) + sum(w for a in range(n) for b, w in edges[a].items() if a < b and side[a] != side[b])
        assert cost(main_text.cut(evidence, edges)) == pytest.approx(min(cost([k >> i & 1 for i in range(n)]) for k in range(1 << n)))
