"""Drop lines whose template recurs across documents, found with a fixed-depth template tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.common import WORD, maybe_repeated, repeat_filter, spread, stored
from loadcast.sources.tables import read_table

LEADING = 3  # tokens that, after the token count, choose a line's leaf
SIMILAR = 0.8  # share of its tokens that a line has in common with its template
MIN_DOCUMENTS = 3


def _masked(text: str) -> Column:
    """A text with every token that has a digit replaced by one mark."""
    number = r"[^ \t-\r0-9]*+[0-9][^ \t-\r]*+"
    return F.when(F.col(text).rlike("[0-9]"), F.regexp_replace(text, number, "<*>")).otherwise(F.col(text))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with words: its document, place, text, and a hash of its leading tokens, numbers masked."""
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
    lines = lines.where(F.col("line").rlike(r"[^ \t-\r]"))
    first = F.split(F.concat(F.lit(" "), "line"), WORD, LEADING + 2)  # nothing, the leading tokens, the rest
    lines = lines.withColumn("first", F.array_join(F.array_remove(F.slice(first, 2, LEADING), ""), " "))
    return lines.select("id", "h", "pos", "line", F.xxhash64(_masked("first")).alias("lead"))


def _rare_places(kinds: DataFrame, min_documents: int) -> DataFrame:
    """Sets of two or more places per leaf that vary in a template of these lines.

    What varies is rarer at its place than what a template's lines share. So
    each line proposes its two rarest places, its three rarest and so on; a set
    counts if different lines are equal without it.
    """
    tokens = kinds.select("leaf", "line_hash", "docs", "spare", "total", F.posexplode("codes").alias("place", "code")).where(F.col("place") >= LEADING)
    often = tokens.groupBy("leaf", "code").agg(F.sum("docs").alias("often"))
    rare = tokens.join(spread(often, "leaf", "code"), ["leaf", "code"]).groupBy("leaf", "line_hash", "docs", "spare", "total").agg(
        F.array_sort(F.collect_list(F.struct("often", "place", "code"))).alias("rare"))
    rare = rare.withColumn("rare", F.expr("slice(rare, 1, spare)")).where("size(rare) > 1")
    sets = rare.select("leaf", "docs", "total", "rare", F.explode(F.expr("sequence(2, size(rare))")).alias("m")).withColumn("rare", F.expr("slice(rare, 1, m)"))
    sets = sets.select("leaf", "docs", F.array_sort("rare.place").alias("places"), F.expr("aggregate(rare, total, (rest, r) -> rest ^ r.code)").alias("rest"))
    shared = sets.groupBy("leaf", "places", "rest").agg(F.sum("docs").alias("docs"), F.count("*").alias("kinds"))
    return shared.where((F.col("docs") >= min_documents) & (F.col("kinds") > 1)).select("leaf", "places").distinct()


def _recurring_templates(placed: DataFrame, min_documents: int) -> DataFrame:
    """The ``template`` of each different line that has one in enough documents.

    ``placed`` has each leaf's different lines once per document. Every token
    with its place has a code; a template is known by the codes of the places
    that don't vary, combined by exclusive or.
    """
    kinds = placed.groupBy("leaf", "line_hash").agg(F.sum("n").alias("n"), F.count("id").alias("docs"), F.min("id").alias("first_id"), F.first("line").alias("line"))
    kinds = kinds.withColumn("codes", F.transform(F.split("line", " "), lambda w, i: F.xxhash64(w, i)))
    kinds = kinds.withColumn("total", F.expr("aggregate(codes, 0L, (rest, code) -> rest ^ code)"))
    kinds = kinds.withColumn("spare", F.size("codes") - F.ceil(SIMILAR * F.size("codes")).cast("int"))
    kinds = stored(kinds.select("leaf", "line_hash", "n", "docs", "first_id", "codes", "total", "spare"), "lines")

    heads = kinds.groupBy("leaf").agg(F.max(F.struct("n", "line_hash", "codes")).alias("head"))
    equal = F.size(F.filter(F.zip_with("codes", "head.codes", lambda a, b: a == b), lambda same: same))
    kinds = kinds.join(spread(heads, "leaf"), "leaf").withColumn("as_head", equal >= F.size("codes") - F.col("spare")).drop("head")
    kinds = stored(kinds, "lines")
    as_head = kinds.where("as_head").select("leaf", "line_hash", "docs", F.xxhash64("leaf", F.lit("head")).alias("template"))
    # At least so many documents have the head's template; where that is enough, its lines need no other.
    surely = kinds.where("as_head and first_id is not null").groupBy("leaf", "first_id").agg(F.max("docs").alias("docs")).groupBy("leaf").agg(
        F.greatest(F.count("*"), F.max("docs")).alias("documents")).where(F.col("documents") >= min_documents)
    others = kinds.where("spare > 1 and not as_head").unionByName(kinds.where("spare > 1 and as_head").join(spread(surely, "leaf"), "leaf", "left_anti"))
    one = F.expr(f"if(spare > 0, transform(slice(codes, {LEADING + 1}, size(codes)), code -> total ^ code), array())")
    alike = kinds.select("leaf", "line_hash", "docs", F.explode(F.concat(F.array("total"), one)).alias("rest"))
    more = kinds.join(stored(_rare_places(others, min_documents), "lines"), "leaf")
    more = more.select("leaf", "line_hash", "docs", F.expr("aggregate(places, total, (rest, place) -> rest ^ codes[place])").alias("rest"))
    alike = alike.union(more).select("leaf", "line_hash", "docs", F.xxhash64("leaf", "rest").alias("template"))
    matches = as_head.union(alike)
    enough = matches.groupBy("template").agg(F.sum("docs").alias("at_most")).where(F.col("at_most") >= min_documents)
    matches = stored(matches.join(spread(enough, "template"), "template").drop("at_most"), "lines")

    # A line in enough documents by itself settles its templates; only for the others do documents have to be told apart.
    ids = placed.where("id is not null").select("leaf", "line_hash", "id")
    few = matches.where(F.col("docs") < min_documents).join(ids, ["leaf", "line_hash"]).select("template", "id").distinct().groupBy("template").agg(F.count("*").alias("documents"))
    many = matches.where(F.col("docs") >= min_documents).groupBy("template").agg(F.sum("docs").alias("documents"))
    documents = few.union(many).groupBy("template").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    best = matches.join(spread(documents, "template"), "template").groupBy("leaf", "line_hash").agg(F.max(F.struct("documents", "template")).alias("best"))
    return stored(best.select("leaf", "line_hash", "best.template"), "lines")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` documents, but for its first document.

    Tokens with a digit are variable fields. The tree leads a line by its token
    count and leading tokens to a leaf, which holds any number of templates.
    Lines are of one template if they are equal but for the same few places,
    or if they share most tokens with the leaf's most frequent line. A line of
    several templates counts for each and goes with the one in most documents.
    The document with the smallest id keeps its lines, so no content is lost
    altogether.

    Returns all columns of ``docs`` with the text's recurring lines removed,
    and ``lines_dropped``, which replaces a column of that name. Null texts stay
    null and blank lines stay. Rows with one id are one document. Rows with a
    null id don't count as documents and keep no recurring line.
    """
    leads = _lines(docs, id_col, text_col).select(F.col("lead").alias("h"), "id").where("id is not null").distinct()
    shared = maybe_repeated(_lines(docs, id_col, text_col), "lead", stored(repeat_filter(leads), "lines")).where("maybe")
    tokens = shared.withColumn("line", _masked("line")).withColumn("tokens", F.array_remove(F.split("line", WORD), ""))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING))
    lines = tokens.select("id", "h", "pos", leaf.alias("leaf"), F.array_join("tokens", " ").alias("line"))
    lines = stored(lines.withColumn("line_hash", F.xxhash64("line")), "lines")

    live = stored(lines.where("id is not null").select("leaf", "id").distinct().groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf"), "lines")
    placed = stored(lines.join(live, "leaf").groupBy("leaf", "line_hash", "id").agg(F.count("*").alias("n"), F.first("line").alias("line")), "lines")
    templates = _recurring_templates(placed, min_documents)
    homes = placed.join(templates, ["leaf", "line_hash"]).groupBy("template").agg(F.min("id").alias("home"))
    recurring = stored(templates.join(spread(homes, "template"), "template").select("leaf", "line_hash", "home"), "lines")

    # Each document's dropped lines as bits, 64 lines to a number.
    dropped = lines.join(recurring, ["leaf", "line_hash"]).where("id is null or id != home")
    bits = dropped.groupBy("id", "h", F.shiftright("pos", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, pos & 63)")).alias("bits"))
    bits = bits.groupBy("id", "h").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"), F.max("word").alias("last"))
    bits = bits.select("id", "h", F.transform(F.sequence(F.lit(0), "last"), lambda w: F.coalesce(F.col("words")[w], F.lit(0).cast("long"))).alias("bits"))

    whole = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_h"), F.split(text_col, "\n").alias("all_lines"))
    whole = whole.join(bits, (F.col("own_h") == F.col("h")) & F.col("own_id").eqNullSafe(F.col("id")), "left")
    kept = F.expr("filter(all_lines, (line, i) -> coalesce(getbit(get(bits, shiftright(i, 6)), i & 63), 0) = 0)")
    whole = whole.withColumn("kept", F.when(F.col("bits").isNull(), F.col("all_lines")).otherwise(kept))
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c != "lines_dropped"]
    return whole.select(*columns, F.coalesce(F.size("all_lines") - F.size("kept"), F.lit(0)).alias("lines_dropped"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` of a folder without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, folder, "documents"))
