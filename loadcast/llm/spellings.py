"""Group spelling variants: word acceptors composed with a one-edit transducer find all words one letter apart."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.common import spread, stored
from loadcast.llm.rolling import mix

MIN_LETTERS = 7
MIN_COUNT = 2
LEAD = 10  # times as frequent as a variant is its form
GROUP_CELLS = 1 << 19  # letters, or words, of a group of words that one task compares
BATCH_CELLS = 1 << 21

_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = MIN_LETTERS) -> DataFrame:
    """``id_col`` and ``word`` of every longest run of at least ``least`` Latin letters, with A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(text_col, F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", F.translate("word", _A_TO_Z, _A_TO_Z.lower()))


def count_words(runs: DataFrame, least: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Each different ``word`` of at least ``least`` letters and how often it occurs (``n``), if that is ``min_count`` times or more."""
    return runs.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _acceptor(codes: np.ndarray, group: np.ndarray) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """The smallest automaton that accepts each group's words, and the nodes of the words' prefix tree.

    ``codes`` has a word's letters in each row, padded with 0; rows are sorted
    by group and letters, and no two are equal. ``nodes`` has the first row and
    number of rows of every prefix, its length and its ``state``. States are
    equal if the same endings follow. ``states`` has each state's edges from
    ``start`` on (``degree`` of them), and whether a word may end there
    (``final``). ``edges`` holds, in the order of ``key`` (state and letter), the
    state an edge leads ``to``, and how many of the state's words come before.
    """
    rows, width = codes.shape
    length = (codes > 0).sum(axis=1)
    same = np.logical_and.accumulate(np.column_stack([group[1:] == group[:-1], codes[1:] == codes[:-1]]), axis=1)
    new = np.vstack([np.ones((1, width + 1), bool), ~same])
    first = [np.flatnonzero(new[:, t] & (length >= t)) for t in range(width + 1)]
    offset = np.cumsum([0, *map(len, first)])
    nodes = {"first": np.concatenate(first), "depth": np.repeat(np.arange(width + 1), np.diff(offset))}
    nodes["final"] = length[nodes["first"]] == nodes["depth"]
    nodes["words"] = np.zeros(offset[-1], np.int64)
    meaning = np.where(nodes["final"], np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
    parents, children = [], []
    for t in range(width, -1, -1):
        own = slice(offset[t], offset[t + 1])
        nodes["words"][own] += nodes["final"][own]
        meaning[own] = mix(meaning[own])
        if t:
            parent = offset[t - 1] + np.searchsorted(first[t - 1], first[t], "right") - 1
            letter = codes[first[t], t - 1].astype(np.uint64)
            np.add.at(meaning, parent, mix(meaning[own] ^ mix(letter)))
            np.add.at(nodes["words"], parent, nodes["words"][own])
            parents.append(parent)
            children.append(np.arange(offset[t], offset[t + 1]))
    _, sample, nodes["state"] = np.unique(meaning, return_index=True, return_inverse=True)
    parent, child = np.concatenate([*parents, np.zeros(0, int)]), np.concatenate([*children, np.zeros(0, int)])
    kept = sample[nodes["state"][parent]] == parent
    parent, child = parent[kept], child[kept]
    key = (nodes["state"][parent] << 21) | codes[nodes["first"][child], nodes["depth"][child] - 1].astype(np.int64)
    order = np.argsort(key)
    parent, child = parent[order], child[order]
    edges = {"key": key[order], "to": nodes["state"][child], "before": nodes["first"][child] - nodes["first"][parent]}
    degree = np.bincount(nodes["state"][parent], minlength=len(sample))
    return nodes, edges | {"start": np.cumsum(degree) - degree, "degree": degree, "final": nodes["final"][sample]}


def _each(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``start, start + 1, ...``, ``count`` of them for each start, and which start each is of."""
    which = np.repeat(np.arange(len(count)), count)
    return start[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count), which


def one_edit_pairs(codes: np.ndarray, group: np.ndarray, room: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Pairs of rows (two columns) of the same group that differ by one replaced or deleted letter.

    ``codes`` and ``group`` are as ``_acceptor`` takes them. The edit lies among
    the first ``room`` letters of a group's words. Of equal neighbouring letters
    the last counts as the deleted one, so that no pair comes twice. ``short``
    words are only compared with longer ones.

    The automaton is composed with a transducer that copies letters, edits
    once, and copies on. Before the edit both sides are in the same place, so
    the composition starts from every prefix with its edits, and then follows
    letters that both sides have.
    """
    nodes, machine = _acceptor(codes, group)
    starts = np.flatnonzero((nodes["words"] > 1) & (nodes["depth"] < room[nodes["first"]]))
    state, row = nodes["state"][starts], nodes["first"][starts]
    edge, of = _each(machine["start"][state], machine["degree"][state])
    last = (machine["start"] + machine["degree"])[state[of]]
    other, by = _each(edge + 1, last - edge - 1)
    letter = machine["key"] & ((1 << 21) - 1)
    replaced = [machine["to"][edge[by]], machine["to"][other], row[of[by]] + machine["before"][edge[by]], row[of[by]] + machine["before"][other], np.zeros(len(by), np.int64)]
    deleted = [machine["to"][edge], state[of], row[of] + machine["before"][edge], row[of], letter[edge]]
    p, q, i, j, barred = (np.concatenate(x) for x in zip(replaced, deleted))
    is_replaced = np.arange(len(p)) < len(by)
    found = []
    while len(p):
        done = machine["final"][p] & machine["final"][q]
        done[done] = ~(is_replaced[done] & short[i[done]])
        found.append(np.column_stack([i[done], j[done]]))
        swap = machine["degree"][p] > machine["degree"][q]
        p, q, i, j = np.where(swap, q, p), np.where(swap, p, q), np.where(swap, j, i), np.where(swap, i, j)
        edge, of = _each(machine["start"][p], machine["degree"][p])
        wanted = (q[of] << 21) | letter[edge]
        at = np.minimum(np.searchsorted(machine["key"], wanted), len(machine["key"]) - 1)
        both = (machine["key"][at] == wanted) & (letter[edge] != barred[of])
        edge, of, at = edge[both], of[both], at[both]
        p, q, i, j, is_replaced = machine["to"][edge], machine["to"][at], i[of] + machine["before"][edge], j[of] + machine["before"][at], is_replaced[of]
        barred = np.zeros(len(p), np.int64)
    return np.concatenate([*found, np.zeros((0, 2), np.int64)])


def _nearest_in_batch(batch: pa.Table) -> pa.RecordBatch:
    """For each word its number of near words in its groups here, and the most frequent of them."""
    heads, rests, tails = (batch[c].combine_chunks() for c in ("head", "rest", "tail"))
    lengths = np.array([len(x) for x in rests.to_pylist()], np.int64)
    codes = np.zeros((len(batch), max(1, lengths.max())), np.uint32)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer("".join(rests.to_pylist()).encode("utf-32-le"), np.uint32) + 1
    pairs = one_edit_pairs(codes, batch["group"].to_numpy(), batch["room"].to_numpy(), batch["short"].to_numpy())
    one, other = np.concatenate([pairs, pairs[:, ::-1]]).T
    words = [h + r[: len(r) - x] + t for h, r, t, x in zip(heads.to_pylist(), rests.to_pylist(), tails.to_pylist(), batch["shared"].to_pylist())]
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    n = batch["n"].to_numpy()
    order = np.lexsort((rank[other], -n[other], one))
    one, other = one[order], other[order]
    which, first, near = np.unique(one, return_index=True, return_counts=True)
    best = other[first]
    return pa.RecordBatch.from_arrays([pa.array([words[i] for i in which], pa.string()), pa.array(near), pa.array(n[best]), pa.array([words[i] for i in best], pa.string())], ["word", "n_near", "form_n", "form"])


def _halves(spans: DataFrame) -> DataFrame:
    middle = F.expr("from + (to - from) div 2")
    halves = F.array(F.struct(F.col("from"), middle.alias("to")), F.struct(middle.alias("from"), F.col("to")))
    return spans.withColumn("half", F.explode(halves)).where("half.from < half.to").select("word", "n", "longer", "half.from", "half.to")


def _groups(words: DataFrame, group_cells: int) -> DataFrame:
    """Every word with the groups in which its near words are, of bounded size.

    If two words differ by one letter, the longer one has ``longer`` letters, and
    the edit lies in its letters ``from`` to ``to``, then they share what stands
    before and after. So each word meets the words that share its first half
    and those that share its second half. Groups that are too large are halved
    again: their words then share three quarters, and so on. A group whose edit
    has one place left has no more words than there are letters.
    """
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    spans = _halves(words.select("word", "n", longer).select("*", F.lit(0).alias("from"), F.col("longer").alias("to")))
    done = None
    while True:
        short = F.col("longer") - F.length("word")
        head, tail = F.expr("left(word, from)"), F.expr("substring(word, to - longer + length(word) + 1)")
        spans = spans.select("*", short.alias("short"), head.alias("head"), tail.alias("tail")).withColumn("key", F.xxhash64("longer", "from", "head", "tail"))
        sizes = spans.groupBy("key").agg(F.sum(F.col("to") - F.col("from") + 1).alias("cells")).where(F.col("cells") > group_cells)
        large = stored(sizes.select("key"), "spellings")
        if large.isEmpty():
            return spans if done is None else done.unionByName(spans)
        spans = stored(spans.join(large.withColumn("large", F.lit(True)), "key", "left"), "spellings")
        ready = spans.where("large is null or to - from = 1").drop("large")
        done = ready if done is None else done.unionByName(ready)
        spans = _halves(spans.where("large and to - from > 1"))


def near_words(words: DataFrame, group_cells: int = GROUP_CELLS) -> DataFrame:
    """For every ``word`` with near words how many it has (``n_near``), and the most frequent one (``form``, ``form_n``).

    ``words`` has different words and their frequencies ``n``. Of equally
    frequent near words the first by code point is taken.
    """
    groups = _groups(words, group_cells)
    rest = F.expr("substring(word, from + 1, to - from - short)")
    shared = F.when(F.length("tail") > 0, 1).otherwise(0)
    rows = groups.select("longer", "from", "head", "tail", F.concat(rest, F.left("tail", F.lit(1))).alias("rest"), "n", (F.col("to") - F.col("from")).alias("room"), (F.col("short") == 1).alias("short"), shared.alias("shared"))
    keys = ["longer", "from", "head", "tail"]
    rows = rows.repartition(*keys).sortWithinPartitions(*keys, "rest")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []

        def groups_of(table: pa.Table) -> np.ndarray:
            new = np.zeros(len(table), bool)
            for key in keys:
                column = table[key].combine_chunks()
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            return np.cumsum(new)

        def found(table: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
            several = np.bincount(group)[group] > 1
            if several.any():
                yield _nearest_in_batch(table.append_column("group", pa.array(group)).filter(pa.array(several)))

        cells = 0
        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]))
            cells += len(batch) * (1 + max(batch["room"].to_pylist(), default=0))
            if cells > BATCH_CELLS:
                table = pa.concat_tables(waiting).combine_chunks()
                group = groups_of(table)
                whole = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
                yield from found(table[:whole], group[:whole])
                waiting, cells = [table[whole:]], 0
        if waiting:
            table = pa.concat_tables(waiting).combine_chunks()
            yield from found(table, groups_of(table))

    parts = rows.mapInArrow(compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form", "form_n"))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", "best.form_n")


def group_spellings(words: DataFrame, lead: int = LEAD, group_cells: int = GROUP_CELLS) -> DataFrame:
    """The standard form of every ``word``, from the words' frequencies ``n``.

    Two words are near if one inserted, deleted or replaced letter makes them
    equal. A word's ``form`` is its most frequent near word (of equally frequent
    ones the first by code point) if that is at least ``lead`` times as
    frequent; ``root`` follows forms to the last, and is the word itself without
    one. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Rows that repeat a word add up; null words and frequencies below 1 are left
    out. Other columns are ignored.
    """
    words = stored(words.where("word is not null and n > 0").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "spellings")
    near = words.join(spread(near_words(words, group_cells), "word"), "word", "left")
    is_form = F.col("form_n") >= lead * F.col("n")
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "spellings")

    # Frequencies rise by ``lead`` from form to form, which bounds the chains; each join doubles how far a root reaches.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, max(2, lead)))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spellings")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
