"""Duplicate removal against brute force, on small texts made up here."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadcast.llm.common import maybe_repeated, repeat_filter
from loadcast.llm.exact_copies import mark_exact_copies
from loadcast.llm.graph import connected_components
from loadcast.llm.near_copies import linked_to, near_copies
from loadcast.llm.recurring_lines import _lines, drop_recurring_lines
from loadcast.llm.repeated_passages import remove_repeated_passages
from loadcast.llm.rolling import column_bytes, slices, word_hashes

# Made-up texts: nulls, empty and blank ones, ties, one long text, copies and near copies.
RNG = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(RNG.choice(WORDS) for _ in range(3000))
TEXTS = [None, "", " \t\n", "one", "One", "one two", "É é x", LONG, LONG, LONG.replace("w7 ", "w8 "), LONG.upper()]
TEXTS += [" ".join(RNG.choice("ab") for _ in range(RNG.randint(0, 50))) for _ in range(25)]
IDS = [None if i % 9 == 4 else i // 2 if i < 8 else i for i in range(len(TEXTS))]
SCHEMA = "doc_id long, text string, id string, row int, h int, n int, doc string"  # names that the operators use themselves


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, 2, 3, None) for i, t in zip(IDS, TEXTS)], SCHEMA).repartition(3)


def words(text):
    return (text or "").encode().split()


def test_words_and_their_hashes():
    column = pa.array([t for t in TEXTS])
    data, bounds = column_bytes(column[1:])
    seen, counts = {}, []
    for at, end, part, ends in slices(data, bounds):
        hashes, rows = word_hashes(part, ends)
        counts += np.diff(rows).tolist()
        for i in range(at, end):
            for w, h in zip(words(TEXTS[i + 1]), hashes[rows[i - at] : rows[i - at + 1]]):
                assert seen.setdefault(w, h) == h
    assert counts == [len(words(t)) for t in TEXTS[1:]] and len(set(seen.values())) == len(seen)


def test_repeat_filter_misses_no_repeated_value(spark):
    rows = spark.range(300).select((F.col("id") % 200).alias("h"))
    for slots in (64, 1 << 12):
        marked = maybe_repeated(rows, "h", repeat_filter(rows, slots), slots).groupBy("h").agg(F.count("*").alias("n"), F.min("maybe").alias("maybe")).collect()
        assert all(r["maybe"] for r in marked if r["n"] > 1)
    assert sum(not r["maybe"] for r in marked) > 50


def test_exact_copies(docs):
    rows = mark_exact_copies(docs).collect()
    groups = {}
    for i, t in zip(IDS, TEXTS):
        groups.setdefault(hashlib.sha256((t or "").encode()).hexdigest(), []).append(i)
    largest = lambda ids: max((i for i in ids if i is not None), default=None)
    expected = Counter((i, largest(ids), len(ids), sha) for sha, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(groups.keys())
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(100, 101), (7, 7), (500, 500), (300, 200), (200, 250)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 250: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 85), (1, 60)])
def test_near_copies(docs, size, percent):
    def shingles(text):
        w = [bytes(c + 32 if 65 <= c <= 90 else c for c in x) for x in words(text)]
        return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets, group = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    name = {g: min((i for i, h in zip(IDS, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, len(s), name[g], i == name[g]) for i, s, g in zip(IDS, sets, group))
    assert Counter(tuple(r) for r in near_copies(docs, words=size, percent=percent).collect()) == expected


def test_links_inside_a_block_connect_through_others():
    sets = [np.arange(a, a + 10, dtype=np.uint64) for a in (0, 1, 2, 3, 50, 51)] + [np.array([99], np.uint64)]
    assert linked_to(sets, 80).tolist() == [0, 0, 0, 0, 4, 4, 6]


@pytest.mark.parametrize("window", [1, 2, 5, 9])
def test_repeated_passages(docs, window):
    seen = Counter(tuple(w[i : i + window]) for w in map(words, TEXTS) for i in range(len(w) - window + 1))
    expected = []
    for i, w in zip(IDS, map(words, TEXTS)):
        covered = {k for s in range(len(w) - window + 1) if seen[tuple(w[s : s + window])] > 1 for k in range(s, s + window)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in covered)
        expected.append((i, len(w), len(covered), hashlib.sha256(kept).hexdigest(), kept.decode()))
    assert Counter(tuple(r) for r in remove_repeated_passages(docs, window=window).collect()) == Counter(expected)


def test_recurring_lines(spark):
    # Made-up page furniture with numbers and one changing word, among lines of their own.
    rows = [(i, f"only in {i * 'x'}\npage {i} of 9\n\nread more about our new offer for {name} right now today\n  page 3  of 12", "web")
            for i, name in enumerate(["cats", "dogs", "dogs", "birds"], start=1)]
    rows += [(5, "said twice here\nsaid twice here", None), (6, None, None), (7, "", None), (None, "page 1 of 9\nmine", None), (1, rows[0][1], "web")]
    out = drop_recurring_lines(spark.createDataFrame(rows, "doc_id int, text string, lines_dropped string"))
    got = Counter((r.doc_id, r.text, r.lines_dropped) for r in out.collect())
    assert got == Counter([(1, rows[0][1], 0)] * 2 + [(i, f"only in {i * 'x'}\n", 3) for i in (2, 3, 4)] + [(5, rows[4][1], 0), (6, None, 0), (7, "", 0), (None, "mine", 1)])
    assert out.columns == ["doc_id", "text", "lines_dropped"]


def test_leaf_holds_many_templates(spark):
    # Made-up furniture: three families share their length and first words, and a changing word hides two of them.
    names, days = ["Ann", "Bo", "Cy", "Di"], ["Monday", "Friday", "Sunday", "Tuesday"]
    families = [lambda i: "Posted in the category Gardening by our team", lambda i: f"Posted in the forum by {names[i]} on Monday", lambda i: f"Posted in the blog of {names[i]} last week",
                lambda i: "Posted in the shop by our staff during the day", lambda i: f"Posted in the club by {names[i]} late on {days[i]} night"]
    rows = [(10 * f + i, f"{line(i)}\nown {'x' * (10 * f + i + 1)}") for f, line in enumerate(families) for i in range(4)]
    rows += [(90, "Posted in the attic for nobody to see"), (91, "Posted in the den by Ed and in the den by Flo"), (92, "Posted in the forum by Ann at noon")]
    out = {r.doc_id: r.lines_dropped for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert out == {i: int(i < 90 and i % 10 > 0) for i, _ in rows}


def test_templates_with_several_variable_places(spark):
    # Made-up furniture: 50 templates in few leaves, 1 to 3 places of which vary, among lines of their own with the same words.
    rng = random.Random(3)
    shared, fields = ([f"{c}{a}{b}" for a in "abcdefgh" for b in "abcdefgh"[:n]] for c, n in (("c", 8), ("v", 3)))
    heads, rows = ["sent from our", "posted in the", "see more about"], []
    for t in range(50):
        length = rng.choice([10, 15])
        line = rng.choice(heads).split() + rng.choices(shared, k=length - 3)
        places = rng.sample(range(3, length), 1 + t % (length // 5))
        for _ in range(8):
            for place in places:
                line[place] = rng.choice(fields)
            rows.append((len(rows), " ".join(line)))
    rows += [(len(rows) + i, " ".join(rng.choice(heads).split() + rng.choices(shared + fields, k=rng.choice([7, 12])))) for i in range(400)]
    dropped = {r.doc_id: r.lines_dropped for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert sum(dropped[i] for i in range(400)) >= 0.9 * 50 * 7
    assert not any(dropped[i] for i in range(400, 800))


def test_lines_are_split_into_words_once(spark):
    docs = spark.createDataFrame([(1, "Total 5 items in the box\n \n12 b")], "doc_id int, text string")
    lines = _lines(docs, "doc_id", "text")
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("split(concat(") == 1
    assert [(r.pos, r.line) for r in lines.collect()] == [(0, "Total 5 items in the box"), (2, "12 b")]


def test_blanks_after_a_recurring_line(spark):
    rows = [(1, "Home"), (2, "Home "), (3, "Home\r"), (4, "About us"), (5, "About us\t"), (6, " About us\r")]
    out = drop_recurring_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.doc_id: r.lines_dropped for r in out.collect()} == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1, 6: 1}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for operator in (mark_exact_copies, near_copies, remove_repeated_passages, drop_recurring_lines):
        assert operator(none).count() == 0
