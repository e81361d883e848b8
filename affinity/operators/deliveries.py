"""Route log entries from the CSV lines they are delivered as.

Each row holds one line with its delivery and its place in it.  Fields are
separated by commas; a field in double quotes may hold commas, and a doubled
quote inside it is one quote.  Lines are parsed as text columns, so how they
are spread over files, deliveries and tasks makes no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "entryID,loggedAt,climbID,climbName,climbGrade,userID1,userStars1,userID2,userStars2"

ENTRY_COLUMNS = ["entry_id", "logged_at", "climb_id", "climb_name", "climb_grade",
                 "user_id1", "user_stars1", "user_id2", "user_stars2"]

FIELD = r'\G,("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)(?=,|\z)'
"""A comma and the field after it, right behind the field before."""

WHOLE = r"\A-?[0-9]+\z"
USER = r"\A(-?[0-9]+(\.0)?)?\z"
STARS = r"\A([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)?\z"
UTC_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _unquoted(field: Column) -> Column:
    quoted = field.startswith('"')
    text = F.when(quoted, F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)
    return F.nullif(text, F.lit(""))


def parse_lines(deliveries: DataFrame) -> DataFrame:
    """The lines but for headers: delivery_id, line_id, line, usable, and the entry's columns.

    A line is usable if it has nine fields, whole numbers as entry and climb,
    a UTC time, a name, and in each slot an empty or whole user id (``.0`` at
    its end is allowed) and an empty or numeric star field.  Numbers and times
    out of the types' range make a line unusable.  Empty fields are null.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD), F.lit(1))
    fields = (deliveries.select("delivery_id", "line_id", F.coalesce("line", F.lit("")).alias("line"))
              .where(F.col("line") != HEADER)
              .select("*", F.explode(F.array(raw)).alias("raw"))  # keeps Spark from splitting the line for every use
              .withColumn("complete", (F.size("raw") == 9) & (F.array_join("raw", ",") == F.col("line"))))
    text = [_unquoted(F.get("raw", F.lit(i))) for i in range(9)]
    entry, at, climb, name, grade, user1, stars1, user2, stars2 = text

    def user(field):
        return F.substring_index(field, ".", 1).try_cast("bigint")

    typed = fields.select(
        "delivery_id", "line_id", "line", "complete",
        F.when(entry.rlike(WHOLE), entry.try_cast("bigint")).alias("entry_id"),
        F.when(at.rlike(UTC_TIME), at.try_cast("timestamp")).alias("logged_at"),
        F.when(climb.rlike(WHOLE), climb.try_cast("bigint")).alias("climb_id"),
        name.alias("climb_name"), grade.alias("climb_grade"),
        user(user1).alias("user_id1"), stars1.try_cast("double").alias("user_stars1"),
        user(user2).alias("user_id2"), stars2.try_cast("double").alias("user_stars2"),
        *[(field.isNull() | (field.rlike(pattern) & value.isNotNull())).alias(f"ok{i}")
          for i, (field, pattern, value) in enumerate([
              (user1, USER, user(user1)), (stars1, STARS, stars1.try_cast("double")),
              (user2, USER, user(user2)), (stars2, STARS, stars2.try_cast("double"))])])
    needed = [F.col(c).isNotNull() for c in ("entry_id", "logged_at", "climb_id", "climb_name")]
    usable = F.col("complete")
    for condition in [*needed, *[F.col(f"ok{i}") for i in range(4)]]:
        usable = usable & condition
    return typed.select("delivery_id", "line_id", "line", usable.alias("usable"), *ENTRY_COLUMNS)


def first_arrivals(lines: DataFrame) -> DataFrame:
    """One row per entry: its first usable line by delivery, then by place in it."""
    first = F.min_by(F.struct(*ENTRY_COLUMNS[1:]), F.struct("delivery_id", "line_id"))
    return lines.where("usable").groupBy("entry_id").agg(first.alias("e")).select("entry_id", "e.*")


def new_arrivals(lines: DataFrame, known: DataFrame) -> DataFrame:
    """(delivery_id, and the entry's columns) of each entry not in ``known`` (entry_id), at its first arrival.

    Each delivery has one more row without an entry.  Its ``logged_at`` is the
    latest of all usable lines, repeated ones included: how far time has come.
    """
    usable = lines.where("usable")
    first = F.min_by(F.struct("delivery_id", *ENTRY_COLUMNS[1:]), F.struct("delivery_id", "line_id"))
    entries = (usable.groupBy("entry_id").agg(first.alias("e")).join(known, "entry_id", "left_anti")
               .select("e.delivery_id", "entry_id", *[f"e.{c}" for c in ENTRY_COLUMNS[1:]]))
    latest = usable.groupBy("delivery_id").agg(F.max("logged_at").alias("logged_at"))
    return entries.unionByName(latest, allowMissingColumns=True)


def unusable_lines(lines: DataFrame) -> DataFrame:
    """(delivery_id, line_id, line) of the lines that give no entry."""
    return lines.where(~F.col("usable")).select("delivery_id", "line_id", "line")
