"""Dropping lines that recur across documents, found as log templates are.

Lines are parsed by a tree of fixed depth: first by their number of words, then by
their leading words.  Words with digits are variable fields from the start.  Within
a leaf, a position where one word prevails is constant and the others are variable;
lines that agree with enough constants share the leaf's template.

A template recurs when it stands between several different lines above and several
below.  Adjacent lines that recur together, such as a footer of three lines, are judged
as one block of any length, by the lines outside the block.  Blank lines are passed over.
Copies of one document show a line between the same neighbours, and so count once;
finding them is left to the search for similar documents.  Neighbours are told by a
sketch of all their words, which small edits rarely change.  A recurring template or block stays in the document
with the least id and is dropped elsewhere.  Only DataFrame functions are used, except for
the last few open blocks, which the driver settles at once.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from creditpanel.llm.storage import broadcast_if_small, stored

LEADING_WORDS = 3
VARIABLE = "<*>"
#: Shorter words stand in most lines, and so do not tell neighbouring lines apart.
TELLING_LETTERS = 4
#: A line of more words does not recur by chance, so that two different surroundings suffice.
LONG_LINE_WORDS = 50
#: A text of which a block makes up so much is a copy of the block, and no surroundings of it.
COPY_SHARE = 0.8
#: The last blocks may need as many rounds as they have lines.  Once the runs that hold them have no more
#: lines than this, the rounds no longer are jobs of their own.
FEW_LINES = 20_000


def _masked(line: Column) -> Column:
    """The line with single spaces between words, and every word that holds a digit made variable."""
    uneven = reduce(or_, (F.contains(line, F.lit(gap)) for gap in ("  ", "\t", "\r", "\f", "\v")))
    line = F.trim(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line))
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*", VARIABLE)).otherwise(line)


def _sketch(line: Column) -> Column:
    """A MinHash of two values over the words of the whole line; lines without longer words are known by all characters."""
    hashes = F.transform(F.split(line, " "), lambda word: F.when(F.length(word) >= TELLING_LETTERS, F.xxhash64(word)))
    ends = F.transform(F.array(hashes), lambda h: F.struct(F.array_min(h).alias("least"), F.array_max(h).alias("most")))
    return F.get(F.transform(ends, lambda e: F.when(e["least"].isNull(), F.xxhash64(F.trim(line))).otherwise(
        F.xxhash64(e["least"], e["most"]))), F.lit(0))


def _line_table(texts: DataFrame) -> DataFrame:
    """``(id, text_key, place, line_no, leaf, shape, long, share, above, below)`` for every line that is not blank.

    ``place`` counts the lines that are not blank, and ``share`` is the part of the text that the line makes up.
    At the edge of a text, the text itself is the surroundings.
    """
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("line_no")))
    written = texts.select("id", F.xxhash64("text").alias("text_key"), F.length(F.trim("text")).alias("_size"),
                           F.filter(numbered, lambda at: F.trim(at["line"]) != "").alias("_lines"))
    sketched = written.withColumn("_sketches", F.transform("_lines", lambda at: _sketch(at["line"])))

    def seen(i: Column) -> Column:
        return F.coalesce(F.get("_sketches", i), "text_key")

    placed = F.transform("_lines", lambda at, i: F.struct(
        at["line"].alias("line"), at["line_no"].alias("line_no"), seen(i - 1).alias("above"), seen(i + 1).alias("below")))
    rows = sketched.select("id", "text_key", "_size", F.posexplode(placed).alias("place", "_at"))

    line = _masked(F.col("_at.line"))
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return rows.select(
        "id", "text_key", "place", "_at.line_no", F.xxhash64(words, F.substring_index(line, " ", LEADING_WORDS)).alias("leaf"),
        F.xxhash64(line).alias("shape"), (words >= LONG_LINE_WORDS).alias("long"),
        (F.length("_at.line") / F.col("_size")).cast("float").alias("share"), "_at.above", "_at.below")


def _surroundings() -> list[Column]:
    """How often lines were seen, and between how many different lines above and below."""
    return [F.count(F.lit(1)).alias("seen"), F.count_distinct("above").alias("n_above"), F.count_distinct("below").alias("n_below")]


def _generalised(shapes: DataFrame, texts: DataFrame, agreement: float) -> DataFrame:
    """``shape`` of every line that agrees with the template of its leaf.

    Looks only at leaves with several shapes, through one example line of each.
    """
    examples = shapes.select("leaf", "shape", "places", "example.*")
    line = F.get(F.split("text", "\n"), F.col("line_no"))
    tokens = (texts.withColumn("text_key", F.xxhash64("text")).join(broadcast_if_small(examples), ["id", "text_key"])
              .dropDuplicates(["leaf", "shape"])
              .select("leaf", "shape", "places", F.posexplode(F.split(_masked(line), " ")).alias("position", "token")))
    tokens = stored(tokens, "template-tokens")
    at = ["leaf", "position"]
    counts = tokens.groupBy(*at, "token").agg(F.sum("places").alias("places"))
    constants = (counts.groupBy(*at).agg(F.max_by("token", F.struct("places", "token")).alias("constant"),
                                         F.max("places").alias("most"), F.sum("places").alias("all"))
                 .where("2 * most > all").select(*at, "constant"))
    agrees = F.avg((F.col("token").eqNullSafe(F.col("constant"))).cast("double"))
    return (tokens.join(constants, at, "left").groupBy("shape").agg(agrees.alias("agreement"))
            .where(F.col("agreement") >= agreement).select("shape"))


def _runs(lines: DataFrame, templates: DataFrame, least_places: int) -> DataFrame:
    """``(text_key, base, id, marks)``: unbroken runs of lines that were seen often, once for each different text.

    A block can only begin with a line seen below enough others, and end with one seen above enough others.
    Each mark holds the least block that its line can belong to, from place ``first`` to ``last``; they are
    null if there is none.  It is ``open`` until that block is judged.
    """
    marked = (lines.join(broadcast_if_small(templates), "shape").groupBy("text_key", "place")
              .agg(F.min("id").alias("id"), *(F.min(c).alias(c) for c in (
                  "template", "share", "above", "below", "n_above", "n_below"))))
    by_text = Window.partitionBy("text_key").orderBy("place")
    by_run = Window.partitionBy("text_key", "run").orderBy("place")
    wide_above, wide_below = F.col("n_above") >= least_places, F.col("n_below") >= least_places
    first = F.last(F.when(wide_above, F.col("place")), ignorenulls=True).over(by_run)
    last = F.first(F.when(wide_below, F.col("place")), ignorenulls=True).over(
        by_run.rowsBetween(0, Window.unboundedFollowing))
    possible = F.col("first").isNotNull() & F.col("last").isNotNull()
    mark = F.struct("place", "template", "share", "above", "below", F.when(possible, F.col("first")).alias("first"),
                    F.when(possible, F.col("last")).alias("last"), (possible & ~(wide_above & wide_below)).alias("open"))
    return (marked.withColumn("run", F.col("place") - F.row_number().over(by_text))
            .withColumn("first", first).withColumn("last", last).groupBy("text_key", "run")
            .agg(F.min("place").alias("base"), F.min("id").alias("id"), F.sort_array(F.collect_list(mark)).alias("marks"))
            .drop("run").where(F.exists("marks", lambda m: m["open"])))


def _widened(runs: DataFrame) -> DataFrame:
    """``runs`` after their ``verdicts``: a block too narrow on one side takes in the block of the next line there."""
    def judged(m: Column) -> Column:
        verdict = F.get(F.filter("verdicts", lambda v: (v["first"] == m["first"]) & (v["last"] == m["last"])), F.lit(0))
        return m.withField("verdict", F.when(m["open"], verdict))

    def next_to(m: Column) -> Column:
        above = F.when(m["verdict"]["wide_above"], m).otherwise(F.get("marks", m["first"] - F.col("base") - 1))
        below = F.when(m["verdict"]["wide_below"], m).otherwise(F.get("marks", m["last"] - F.col("base") + 1))
        return m.withField("above_block", F.struct(above["first"].alias("first"), above["last"].alias("last"))).withField(
            "below_block", F.struct(below["first"].alias("first"), below["last"].alias("last")))

    def wider(m: Column) -> Column:
        alive = m["verdict"].isNotNull() & m["above_block"]["first"].isNotNull() & m["below_block"]["first"].isNotNull()
        first = F.least(m["first"], m["above_block"]["first"], m["below_block"]["first"])
        last = F.greatest(m["last"], m["above_block"]["last"], m["below_block"]["last"])
        return F.struct(
            m["place"].alias("place"), m["template"].alias("template"), m["share"].alias("share"),
            m["above"].alias("above"), m["below"].alias("below"),
            F.when(~m["open"], m["first"]).when(alive, first).alias("first"),
            F.when(~m["open"], m["last"]).when(alive, last).alias("last"),
            (m["open"] & alive & ~(m["verdict"]["wide_above"] & m["verdict"]["wide_below"])).alias("open"))

    for step in (judged, next_to, wider):
        runs = runs.withColumn("marks", F.transform("marks", step))
    return runs.drop("verdicts").where(F.exists("marks", lambda m: m["open"]))


def _lines_in_last_blocks(runs: list[Row], least_places: int) -> list[tuple[int, int, int]]:
    """``(text_key, place, first_id)`` as ``_lines_in_blocks`` finds them in all further rounds, for few ``runs``."""
    found = []
    open_runs = [(run["text_key"], run["base"], run["id"], [m.asDict() for m in run["marks"]]) for run in runs]
    while open_runs:
        seen = defaultdict(list)
        for number, (_, base, _, marks) in enumerate(open_runs):
            for first, last in {(m["first"], m["last"]) for m in marks if m["open"]}:
                inside = marks[first - base:last - base + 1]
                surrounded = reduce(add, (m["share"] for m in inside), 0.0) < COPY_SHARE
                seen[tuple(m["template"] for m in inside)].append(
                    (number, first, last, *((inside[0]["above"], inside[-1]["below"]) if surrounded else (None, None))))
        verdicts = defaultdict(dict)
        for places in seen.values():
            if len(places) < least_places:
                continue
            wide = tuple(len({at[side] for at in places} - {None}) >= least_places for side in (3, 4))
            first_id = min(open_runs[at[0]][2] for at in places)
            for number, first, last, _, _ in places:
                verdicts[number][first, last] = wide
                if all(wide):
                    found += [(open_runs[number][0], place, first_id) for place in range(first, last + 1)]
        widened = [(key, base, least_id, _widened_marks(marks, base, verdicts[number]))
                   for number, (key, base, least_id, marks) in enumerate(open_runs) if number in verdicts]
        open_runs = [run for run in widened if any(m["open"] for m in run[3])]
    return found


def _widened_marks(marks: list[dict], base: int, verdicts: dict[tuple[int, int], tuple[bool, bool]]) -> list[dict]:
    """The marks of one run after the verdicts on its blocks, by the rule of ``_widened``."""
    def after(m: dict) -> dict:
        if not m["open"]:
            return m
        wide, above, below = verdicts.get((m["first"], m["last"])), m["first"] - base - 1, m["last"] - base + 1
        if wide and (wide[0] or above >= 0) and (wide[1] or below < len(marks)):
            joined = [m, m if wide[0] else marks[above], m if wide[1] else marks[below]]
            if all(block["first"] is not None for block in joined):
                return {**m, "first": min(b["first"] for b in joined), "last": max(b["last"] for b in joined), "open": not all(wide)}
        return {**m, "first": None, "last": None, "open": False}

    return [after(m) for m in marks]


def _lines_in_blocks(lines: DataFrame, templates: DataFrame, least_places: int) -> DataFrame:
    """``(text_key, place, first_id)`` for every line of a block that recurs though its lines alone do not.

    Finds the least recurring block around each line.  Blocks grow in all texts alike and by whole
    blocks, so that long ones take few rounds.  A block seen too rarely is given up with all blocks
    that need it, since a longer one is seen no more often.
    """
    runs = stored(_runs(lines, templates, least_places), "line-runs")
    found = runs.select("text_key", F.col("base").alias("place"), F.col("id").alias("first_id")).limit(0)
    begin, end = F.col("first") - F.col("base"), F.col("last") - F.col("base")
    inside = F.slice("marks", begin + 1, end - begin + 1)
    share = F.aggregate(inside, F.lit(0.0), lambda total, m: total + m["share"])
    tried = F.transform(F.filter("marks", lambda m: m["open"]), lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last")))
    while (left := runs.agg(F.sum(F.size("marks"))).first()[0] or 0) > FEW_LINES:
        blocks = stored(runs.select("*", F.inline(F.array_distinct(tried))).select(
            "text_key", "base", "id", "first", "last", F.xxhash64(F.transform(inside, lambda m: m["template"])).alias("block"),
            F.when(share < COPY_SHARE, F.get("marks", begin)["above"]).alias("above"),
            F.when(share < COPY_SHARE, F.get("marks", end)["below"]).alias("below")), "line-blocks")
        counts = stored(blocks.groupBy("block").agg(*_surroundings(), F.min("id").alias("first_id"))
                        .where(F.col("seen") >= least_places)
                        .select("block", "first_id", (F.col("n_above") >= least_places).alias("wide_above"),
                                (F.col("n_below") >= least_places).alias("wide_below")), "block-places")
        judged = blocks.join(broadcast_if_small(counts), "block")
        found = found.unionByName(judged.where("wide_above and wide_below").select(
            "text_key", F.explode(F.sequence("first", "last")).alias("place"), "first_id"))
        verdicts = judged.groupBy("text_key", "base").agg(
            F.collect_list(F.struct("first", "last", "wide_above", "wide_below")).alias("verdicts"))
        runs = stored(_widened(runs.join(verdicts, ["text_key", "base"])), "line-runs")
    last_blocks = _lines_in_last_blocks(runs.collect(), least_places) if left else []
    return found.unionByName(found.sparkSession.createDataFrame(last_blocks, found.schema)) if last_blocks else found


def without_recurring_lines(documents: DataFrame, least_places: int = 3, agreement: float = 0.7,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``documents``; recurring lines are cut from the text.

    ``least_places`` is the number of different surroundings from which a template or
    block recurs, two being enough for a long line, and ``agreement`` the share of a
    line's words that must equal the constants of a template.  Adds ``dropped_lines``, replacing a column of that name.
    Blank lines stay.  A null text stays null; repeated rows are treated alike; rows
    without an id keep their text.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    lines = stored(_line_table(texts), "text-lines")
    places = F.least("n_above", "n_below")
    shapes = stored(lines.groupBy("leaf", "shape").agg(
        *_surroundings(), F.max("long").alias("long"), F.min(F.struct("id", "text_key", "line_no")).alias("example"))
        .withColumn("places", places), "line-shapes")
    leaves = (shapes.groupBy("leaf").agg(F.sum("places").alias("_places"), F.count(F.lit(1)).alias("_shapes"))
              .where((F.col("_places") >= least_places) & (F.col("_shapes") > 1)).select("leaf"))
    general = stored(_generalised(stored(shapes.join(leaves, "leaf"), "line-leaves"), texts, agreement), "line-variants")

    # Lines outside a general template are templates of their own.
    variants = lines.join(broadcast_if_small(general), "shape")
    counts = ["seen", "n_above", "n_below", "long", "first_id"]
    shared = (variants.groupBy("leaf").agg(*_surroundings(), F.max("long").alias("long"), F.min("id").alias("first_id"))
              .join(shapes.join(general, "shape", "left_semi").select("leaf", "shape"), "leaf")
              .select("shape", F.col("leaf").alias("template"), *counts))
    single = (shapes.join(general, "shape", "left_anti").withColumn("first_id", F.col("example.id"))
              .select("shape", F.col("shape").alias("template"), *counts))
    enough = F.when(F.col("long"), min(2, least_places)).otherwise(least_places)
    templates = stored(single.unionByName(shared).where(F.col("seen") >= enough), "line-templates")
    recurring = stored(templates.where(places >= enough).select("shape", "first_id"), "recurring-lines")
    often = templates.where(F.col("seen") >= least_places).drop("seen", "long", "first_id")
    in_blocks = stored(_lines_in_blocks(lines, often, least_places), "recurring-blocks")
    line = ["id", "text_key", "line_no", "first_id"]
    own = "_" * max(map(len, documents.columns)) + "_"  # begins names that no column of the documents can have
    dropped = (lines.join(broadcast_if_small(recurring), "shape").select(line)
               .unionByName(lines.join(broadcast_if_small(in_blocks), ["text_key", "place"]).select(line))
               .where("id <> first_id").groupBy(F.col("id").alias(own + "id"), F.col("text_key").alias(own + "key"))
               .agg(F.collect_set("line_no").alias(own + "dropped")))

    kept = F.array_join(F.filter(F.split(text_column, "\n"), lambda line, i: ~F.array_contains(own + "dropped", i)), "\n")
    joined = documents.join(broadcast_if_small(stored(dropped, "dropped-lines")).hint("shuffle_hash"), [
        F.col(id_column) == F.col(own + "id"), F.xxhash64(text_column) == F.col(own + "key")], "left")
    return (joined.withColumn(text_column, F.when(F.col(own + "dropped").isNull(), F.col(text_column)).otherwise(kept))
            .withColumn("dropped_lines", F.coalesce(F.size(own + "dropped"), F.lit(0)))
            .drop(own + "id", own + "key", own + "dropped"))
