"""Jobs on the climbing data: route log, route catalogue and ratings feed.

Every job reads its inputs with :func:`affinity.sources.tables.read_table`
from a tables folder and returns a DataFrame.  Jobs that must leave tables
behind write them under a run folder (an argument, or a fresh folder under
the session's shared output folder) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.functions.timeparts import utc_year
from affinity.operators import deliveries, fair_scores, history, logs, ratings as R, recommend, route_similarity
from affinity.plans.outputs import run_folder, write_table
from affinity.sources.csv import read_csv, write_csv
from affinity.session import checkpoint_dir
from affinity.sources.tables import check_schema, read_table, table_path

FOCUS_USER = 200000003
"""Default climber of the single-climber reports (the most active one in the feed)."""

TOP_N = 20


def _ratings(spark, d):
    return read_table(spark, d, "climb_ratings", ["user_id", "climb_id", "rating"])


def _catalog(spark, d):
    return read_table(spark, d, "route_catalog")


def _log(spark, d, columns=None):
    return read_table(spark, d, "route_log", columns)


# ---------------------------------------------------------------- route log

def log_slots_to_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both rating slots of every log row as one long bag of (climb_id, user_id, rating).

    Copies are kept as delivered.  Slots with stars but no user are no ratings:
    they are written to ``quarantine`` (entry_id, slot) under the run folder,
    once for each delivered row.
    """
    good, bad = logs.split_userless(logs.rated_slots(_log(spark, tables_dir, [
        "entry_id", "climb_id", "user_id1", "user_stars1", "user_id2", "user_stars2"])))
    write_table(bad.select("entry_id", "slot"), f"{run_folder(spark, 'log_slots_to_ratings', out_dir)}/quarantine")
    return good.select("climb_id", "user_id", "rating")


LOG_SLOTS_TO_RATINGS_SQL = """
select climb_id, user_id1 as user_id, user_stars1 as rating from route_log
where user_stars1 is not null and user_id1 is not null
union all
select climb_id, user_id2, user_stars2 from route_log where user_stars2 is not null and user_id2 is not null
"""


def log_csv_import_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered CSV lines to a typed log table with each entry once, as it first arrived.

    Writes ``log`` and, for lines that cannot be used, ``quarantine``
    (delivery_id, line_id, line) under the run folder; returns the log table.
    """
    lines = deliveries.parse_lines(spark.read.parquet(table_path(tables_dir, "log_deliveries")))
    folder = run_folder(spark, "log_csv_import", out_dir)
    write_table(deliveries.unusable_lines(lines), f"{folder}/quarantine")
    return write_table(deliveries.first_arrivals(lines), f"{folder}/log")


LOG_CSV_IMPORT_SQL = """
with f as (
  select delivery_id, line_id, unnest(regexp_extract(line, '^""" + ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 9) + """$',
    ['entry', 'logged', 'climb', 'name', 'grade', 'u1', 's1', 'u2', 's2']))
  from log_deliveries),
t as (
  select *, try_cast(entry as bigint) as entry_id, try_cast(logged as timestamptz) as logged_at,
         try_cast(climb as bigint) as climb_id,
         case when name[1] = '"' then replace(name[2:-2], '""', '"') else name end as climb_name,
         nullif(case when grade[1] = '"' then replace(grade[2:-2], '""', '"') else grade end, '') as climb_grade
  from f)
select distinct on (entry_id) entry_id, logged_at, climb_id, climb_name, climb_grade,
       try_cast(split_part(u1, '.', 1) as bigint) as user_id1, try_cast(s1 as double) as user_stars1,
       try_cast(split_part(u2, '.', 1) as bigint) as user_id2, try_cast(s2 as double) as user_stars2
from t where entry_id is not null and logged_at is not null and climb_id is not null and climb_name <> ''
  and regexp_full_match(u1, '([0-9]+([.]0)?)?') and regexp_full_match(u2, '([0-9]+([.]0)?)?')
  and (s1 = '' or try_cast(s1 as double) is not null) and (s2 = '' or try_cast(s2 as double) is not null)
order by entry_id, delivery_id, line_id
"""


def route_log_to_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log to tables: ratings (one row per entry and rated slot), catalogue and quarantine.

    The log schema is checked from the Parquet footer before any row is
    read.  Re-sent copies count once.  Slots with stars but no user are not
    ratings; they go to the quarantine table with their entry_id and slot.
    Writes ``ratings``, ``catalog`` and ``quarantine`` under the run folder
    and returns the ratings table.
    """
    raw = spark.read.parquet(table_path(tables_dir, "route_log"))
    check_schema(raw, "route_log")
    log = _log(spark, tables_dir)
    folder = run_folder(spark, "route_log_to_ratings", out_dir)
    # The de-duplicated slots feed two tables; keep them for both writes.
    slots = logs.entry_slots(log).persist(StorageLevel.MEMORY_AND_DISK)
    good, bad = logs.split_userless(slots)
    write_table(bad.select("entry_id", "slot", "climb_id", "rating"), f"{folder}/quarantine")
    ratings = write_table(good.select("entry_id", "slot", "climb_id", "user_id", "rating"), f"{folder}/ratings")
    slots.unpersist()
    write_table(logs.first_logged(log).drop("first_entry_id"), f"{folder}/catalog")
    return ratings


ROUTE_LOG_TO_RATINGS_SQL = """
with e as (select distinct on (entry_id) * from route_log order by entry_id)
select entry_id, 1 as slot, climb_id, user_id1 as user_id, user_stars1 as rating
from e where user_stars1 is not null and user_id1 is not null
union all
select entry_id, 2, climb_id, user_id2, user_stars2 from e where user_stars2 is not null and user_id2 is not null
"""


def catalog_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue built from the log: the first logged name and grade of every climb, text unchanged."""
    log = _log(spark, tables_dir, ["entry_id", "climb_id", "climb_name", "climb_grade"])
    return logs.first_logged(log).drop("first_entry_id")


CATALOG_FROM_LOG_SQL = """
select climb_id, climb_name, climb_grade from (
  select *, row_number() over (partition by climb_id order by entry_id) as rn from route_log) where rn = 1
"""


def catalog_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climbs logged under more than one name or grade text, with the texts the catalogue keeps."""
    log = _log(spark, tables_dir, ["entry_id", "climb_id", "climb_name", "climb_grade"])
    return logs.name_conflicts(log)


CATALOG_NAME_CONFLICTS_SQL = """
with c as (
  select climb_id, count(distinct climb_name) as n_names,
         count(distinct climb_grade) + max(case when climb_grade is null then 1 else 0 end) as n_grades
  from route_log group by climb_id),
f as (select climb_id, climb_name as kept_name, climb_grade as kept_grade from (
  select *, row_number() over (partition by climb_id order by entry_id) as rn from route_log) where rn = 1)
select climb_id, n_names, cast(n_grades as bigint) as n_grades, kept_name, kept_grade
from c join f using (climb_id) where n_names > 1 or n_grades > 1
"""


def catalog_upsert_from_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add climbs first seen in the log to the catalogue; catalogue rows stay untouched.

    The target table (``target``, or a fresh folder of this run) starts as
    the catalogue.  See :func:`upsert_catalog` for the merge rule.
    """
    folder = target.rstrip("/") if target else run_folder(spark, "catalog_upsert", None) + "/catalog"
    log = _log(spark, tables_dir, ["entry_id", "climb_id", "climb_name", "climb_grade"])
    return upsert_catalog(spark, folder, _catalog(spark, tables_dir), log)


def upsert_catalog(spark: SparkSession, folder: str, catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Merge the climbs of ``log`` into the catalogue table at ``folder`` and return it.

    Rows from the catalogue (source 'catalog') are never changed.  Each
    climb only the log knows is added (source 'log') with the name and grade
    of its lowest entry_id; a row added earlier is replaced only when a
    smaller entry_id of that climb arrives, so merging the log in several
    batches ends in the table one merge of the whole log gives, and merging
    the same log again changes nothing.  The merged table is cut from its
    inputs with a reliable checkpoint and then written over the folder.
    """
    checkpoint_dir(spark)
    if _path_exists(spark, folder):
        current = spark.read.parquet(folder)
    else:
        current = catalog.select(
            "climb_id", "climb_name", "climb_grade", F.lit("catalog").alias("source"),
            F.lit(None).cast("bigint").alias("first_entry_id"))
    candidates = logs.first_logged(log).select(
        "climb_id", "climb_name", "climb_grade", F.lit("log").alias("source"), "first_entry_id")
    kept_catalog = current.where(F.col("source") == "catalog")
    from_log = current.where(F.col("source") == "log").unionByName(
        candidates.join(kept_catalog.select("climb_id"), "climb_id", "left_anti"))
    best_log = from_log.groupBy("climb_id").agg(
        F.min_by(F.struct("climb_name", "climb_grade", "source", "first_entry_id"),
                 F.col("first_entry_id")).alias("r")).select("climb_id", "r.*")
    merged = kept_catalog.unionByName(best_log).checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select("climb_id", "climb_name", "climb_grade", "source")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


CATALOG_UPSERT_FROM_LOG_SQL = """
select climb_id, climb_name, climb_grade, 'catalog' as source from route_catalog
union all
select climb_id, climb_name, climb_grade, 'log' from (
  select *, row_number() over (partition by climb_id order by entry_id) as rn from route_log
  where climb_id not in (select climb_id from route_catalog)) where rn = 1
"""


def late_entry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that arrived after an entry with a later event time, and by how many whole seconds."""
    return logs.late_entries(_log(spark, tables_dir, ["entry_id", "logged_at"]))


LATE_ENTRY_REPORT_SQL = """
with e as (select distinct entry_id, logged_at from route_log),
p as (select entry_id, logged_at,
        max(logged_at) over (order by entry_id rows between unbounded preceding and 1 preceding) as prev
      from e)
select entry_id, logged_at,
       cast(floor((epoch_us(prev) - epoch_us(logged_at)) / 1000000) as bigint) as lateness_seconds
from p where prev > logged_at
"""


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year of the log: rows, and sketch estimates of distinct climbers (both slots) and routes."""
    return logs.yearly_distinct_estimates(_log(spark, tables_dir, ["logged_at", "climb_id", "user_id1", "user_id2"]))


def catalog_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log-built catalogue as header-less CSV, check it re-reads to the same rows, return the file's rows."""
    catalog = catalog_from_log(spark, tables_dir)
    folder = run_folder(spark, "catalog_csv_export", out_dir)
    staged = write_table(catalog, f"{folder}/staged")
    write_csv(staged, f"{folder}/catalog_csv")
    schema = "climb_id bigint, climb_name string, climb_grade string"
    back = read_csv(spark, f"{folder}/catalog_csv", schema)
    if not back.exceptAll(staged).isEmpty() or not staged.exceptAll(back).isEmpty():
        raise ValueError(f"catalogue CSV at {folder}/catalog_csv does not re-read to the rows written")
    return back


def ratings_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the long ratings of the log as header-less CSV (climb_id, user_id, rating); return the file's rows.

    Slots with stars but no user go to ``quarantine`` beside the file.
    """
    folder = run_folder(spark, "ratings_csv_export", out_dir)
    write_csv(log_slots_to_ratings(spark, tables_dir, folder), f"{folder}/ratings_csv")
    return read_csv(spark, f"{folder}/ratings_csv", "climb_id bigint, user_id bigint, rating double")


# ---------------------------------------------------------------- catalogue

def climb_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display title of every catalogue route: name, a blank, grade (empty when unknown)."""
    return recommend.catalog_titles(_catalog(spark, tables_dir))


CLIMB_TITLES_SQL = """
select climb_id, climb_name || ' ' || coalesce(climb_grade, '') as title from route_catalog
"""


def ascii_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display titles with every character outside code points 0-127 removed."""
    return recommend.catalog_ascii_titles(_catalog(spark, tables_dir))


ASCII_TITLES_SQL = """
select climb_id, regexp_replace(climb_name || ' ' || coalesce(climb_grade, ''), '[^\\x00-\\x7F]', '', 'g') as ascii_title
from route_catalog
"""


def unrated_catalog_climbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue routes nobody rated (a factor model can never recommend them)."""
    return R.unrated_routes(_catalog(spark, tables_dir), _ratings(spark, tables_dir))


UNRATED_CATALOG_CLIMBS_SQL = """
select climb_id, climb_name, climb_grade from route_catalog c
where not exists (select 1 from climb_ratings r where r.climb_id = c.climb_id and r.rating is not null)
"""


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated route missing from the catalogue: its rows and distinct climbers."""
    return R.orphans(_ratings(spark, tables_dir), _catalog(spark, tables_dir))


ORPHAN_RATINGS_SQL = """
select climb_id, count(*) as n_rows, count(distinct user_id) as n_users from climb_ratings
where climb_id not in (select climb_id from route_catalog) group by climb_id
"""


# ---------------------------------------------------------------- ratings feed

def positive_ratings_guarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings > 0 for training (a bag); fails when none remains."""
    return R.positive_guarded(_ratings(spark, tables_dir))


POSITIVE_RATINGS_GUARDED_SQL = """
select user_id, climb_id, rating from climb_ratings where rating > 0
"""


def ratings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ratings, climbers, routes and null ratings in the feed."""
    return R.summary(_ratings(spark, tables_dir))


RATINGS_SUMMARY_SQL = """
select count(rating) as n_ratings,
       count(distinct case when rating is not null then user_id end) as n_users,
       count(distinct case when rating is not null then climb_id end) as n_climbs,
       count(*) - count(rating) as n_null
from climb_ratings
"""


def distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every climber with a rating and how many rated rows they have."""
    return R.raters(_ratings(spark, tables_dir))


DISTINCT_RATERS_SQL = """
select user_id, count(*) as n_ratings from climb_ratings where rating is not null group by user_id
"""


def user_history(spark: SparkSession, tables_dir: str, user_id: int = FOCUS_USER) -> DataFrame:
    """All rated rows of one climber with route titles (null title for routes not in the catalogue)."""
    rows = R.rated(_ratings(spark, tables_dir)).where(F.col("user_id") == F.lit(user_id))
    titles = recommend.catalog_titles(_catalog(spark, tables_dir))
    return rows.join(titles, "climb_id", "left").select("user_id", "climb_id", "rating", "title")


USER_HISTORY_SQL = """
select r.user_id, r.climb_id, r.rating, c.climb_name || ' ' || coalesce(c.climb_grade, '') as title
from climb_ratings r left join route_catalog c using (climb_id)
where r.user_id = 200000003 and r.rating is not null
"""


def ratings_mean_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ratings of a pair collapsed into their mean, with the number averaged."""
    return R.mean_per_pair(_ratings(spark, tables_dir))


RATINGS_MEAN_DEDUP_SQL = """
select user_id, climb_id, avg(rating) as rating, count(*) as n from climb_ratings
where rating is not null group by user_id, climb_id
"""


def observed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed (mean rating > 0.5) pairs per climber and per route, the scale of ALS regularization."""
    return R.observed_counts(_ratings(spark, tables_dir))


OBSERVED_COUNTS_SQL = """
with p as (select user_id, climb_id, avg(rating) as r from climb_ratings where rating is not null
           group by user_id, climb_id)
select 'user' as side, user_id as id, count(*) filter (where r > 0.5) as n_observed from p group by user_id
union all
select 'climb', climb_id, count(*) filter (where r > 0.5) from p group by climb_id
"""


def duplicate_pair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs rated more than once, with count, distinct values, min, max and mean."""
    return R.repeated_pairs(_ratings(spark, tables_dir))


DUPLICATE_PAIR_REPORT_SQL = """
select user_id, climb_id, count(*) as n, count(distinct rating) as n_distinct, min(rating) as min_rating,
       max(rating) as max_rating, avg(rating) as mean_rating
from climb_ratings where rating is not null group by user_id, climb_id having count(*) > 1
"""


# ---------------------------------------------------------------- splits

_DIGIT_SQL = "cast(('0x' || substr(md5('123123:' || user_id || ':' || climb_id), 1, 8))::bigint % 10 as integer)"


def split_ratings_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated row with its pair digit and split (train 0-5, validation 6-7, test 8-9)."""
    return R.three_way(_ratings(spark, tables_dir))


SPLIT_RATINGS_THREE_WAY_SQL = f"""
select user_id, climb_id, rating, {_DIGIT_SQL} as digit,
       case when {_DIGIT_SQL} < 6 then 'train' when {_DIGIT_SQL} < 8 then 'validation' else 'test' end as split
from climb_ratings where rating is not null
"""


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in train, validation and test, all three always reported."""
    return R.split_sizes(R.three_way(_ratings(spark, tables_dir)))


SPLIT_COUNTS_SQL = f"""
with s as (select case when {_DIGIT_SQL} < 6 then 'train' when {_DIGIT_SQL} < 8 then 'validation' else 'test' end
           as split from climb_ratings where rating is not null),
n as (select * from (values ('train'), ('validation'), ('test')) t(split))
select n.split, count(s.split) as n from n left join s using (split) group by n.split
"""


def ratings_holdout_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averaged pairs with test = digit < 2 (a reproducible 20 percent hold-out)."""
    return R.holdout_cells(_ratings(spark, tables_dir), test_digits=2)


RATINGS_HOLDOUT_20_SQL = f"""
select user_id, climb_id, avg(rating) as rating, {_DIGIT_SQL} < 2 as test
from climb_ratings where rating is not null group by user_id, climb_id
"""


def cold_pair_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluation split: rows, and rows whose climber or route has no train row."""
    return R.cold_share(R.three_way(_ratings(spark, tables_dir)))


COLD_PAIR_SHARE_SQL = f"""
with s as (select user_id, climb_id,
             case when {_DIGIT_SQL} < 6 then 'train' when {_DIGIT_SQL} < 8 then 'validation' else 'test' end as split
           from climb_ratings where rating is not null),
tu as (select distinct user_id from s where split = 'train'),
tc as (select distinct climb_id from s where split = 'train'),
e as (select s.split, tu.user_id is null as cu, tc.climb_id is null as cc
      from s left join tu using (user_id) left join tc using (climb_id) where s.split <> 'train'),
n as (select * from (values ('validation'), ('test')) t(split))
select n.split, count(e.split) as n, count(*) filter (where e.cu) as cold_user,
       count(*) filter (where e.cc) as cold_climb, count(*) filter (where e.cu or e.cc) as cold_any
from n left join e using (split) group by n.split
"""


# ---------------------------------------------------------------- baseline evaluation

def _baseline(spark, tables_dir):
    rows = R.three_way(_ratings(spark, tables_dir))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test").select("user_id", "climb_id", "rating")
    return test, R.route_mean_predictor(train)


def predicted_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test ratings paired with the route-mean prediction from train rows; unpredictable rows dropped."""
    test, predictor = _baseline(spark, tables_dir)
    return R.predicted_vs_actual(test, predictor)


_BASELINE_SQL = f"""
s as (select user_id, climb_id, rating, {_DIGIT_SQL} as digit from climb_ratings where rating is not null),
p as (select climb_id, avg(rating) as prediction from s where digit < 6 group by climb_id),
t as (select user_id, climb_id, rating from s where digit >= 8)
"""

PREDICTED_VS_ACTUAL_SQL = f"""
with {_BASELINE_SQL}
select t.user_id, t.climb_id, t.rating, p.prediction from t join p using (climb_id)
"""


def rmse_declared_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline RMSE over the whole test set as divisor, and over the predicted rows only."""
    test, predictor = _baseline(spark, tables_dir)
    return R.rmse_declared(test, predictor)


RMSE_DECLARED_N_SQL = f"""
with {_BASELINE_SQL},
j as (select t.rating, p.prediction from t left join p using (climb_id)),
a as (select count(*) as n_declared, count(prediction) as n_joined,
             sum((prediction - rating) * (prediction - rating)) as sse from j)
select n_declared, n_joined, sse, sqrt(sse / nullif(n_declared, 0)) as rmse,
       sqrt(sse / nullif(n_joined, 0)) as rmse_joined from a
"""


def rmse_cross_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline RMSE when predictions are matched to test rows on the pair (k repeats give k x k matches)."""
    test, predictor = _baseline(spark, tables_dir)
    predictions = test.join(predictor, "climb_id").select("user_id", "climb_id", "prediction")
    return R.rmse_cross(test, predictions)


RMSE_CROSS_DUPLICATES_SQL = f"""
with {_BASELINE_SQL},
pl as (select t.user_id, t.climb_id, p.prediction from t join p using (climb_id)),
m as (select pl.prediction, t.rating from pl join t using (user_id, climb_id))
select (select count(*) from t) as n_declared, (select count(*) from m) as n_matches,
       sqrt((select sum((prediction - rating) * (prediction - rating)) from m) / nullif((select count(*) from t), 0)) as rmse
"""


def rmse_masked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked error of a route-mean baseline on the 20 percent hold-out of averaged cells."""
    cells = R.holdout_cells(_ratings(spark, tables_dir), test_digits=2)
    train = cells.where(~F.col("test") & (F.col("rating") > R.OBSERVED_ABOVE))
    predictor = R.route_mean_predictor(train)
    return R.rmse_masked(cells.where(F.col("test")), predictor)


RMSE_MASKED_SQL = f"""
with c as (select user_id, climb_id, avg(rating) as rating, {_DIGIT_SQL} < 2 as test
           from climb_ratings where rating is not null group by user_id, climb_id),
p as (select climb_id, avg(rating) as prediction from c where not test and rating > 0.5 group by climb_id),
t as (select c.rating, p.prediction from c left join p using (climb_id) where c.test)
select count(*) filter (where rating <> 0) as n_nonzero, count(*) filter (where rating > 0.5) as n_observed,
       coalesce(sum((rating - prediction) * (rating - prediction)) filter (where rating > 0.5), 0) as sse,
       sqrt(coalesce(sum((rating - prediction) * (rating - prediction)) filter (where rating > 0.5), 0)
            / nullif(count(*) filter (where rating <> 0), 0)) as rmse
from t
"""


# ---------------------------------------------------------------- recommendations by popularity

def unseen_candidates(spark: SparkSession, tables_dir: str, user_id: int = FOCUS_USER) -> DataFrame:
    """Catalogue routes the climber has no ratings row for: the candidate set of a recommendation."""
    return recommend.unseen_for_user(_catalog(spark, tables_dir), _ratings(spark, tables_dir), user_id)


UNSEEN_CANDIDATES_SQL = """
select 200000003::bigint as user_id, climb_id from route_catalog c
where not exists (select 1 from climb_ratings r where r.climb_id = c.climb_id and r.user_id = 200000003)
"""


def popularity_top_n_unseen(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """For every climber the n best-rated catalogue routes they have not rated (mean rating, ties by id)."""
    ratings = R.rated(_ratings(spark, tables_dir))
    catalog = _catalog(spark, tables_dir)
    scored = recommend.popularity_scores(ratings, catalog).join(recommend.catalog_titles(catalog), "climb_id")
    return recommend.top_n_shared_score(scored, ratings.select("user_id", "climb_id"), n)


POPULARITY_TOP_N_UNSEEN_SQL = """
with r as (select * from climb_ratings where rating is not null),
s as (select climb_id, sum(rating::decimal(38,10))::double / count(*) as score from r
      where climb_id in (select climb_id from route_catalog)
      group by climb_id),
u as (select distinct user_id from r),
c as (select u.user_id, s.climb_id, s.score from u cross join s
      where not exists (select 1 from r where r.user_id = u.user_id and r.climb_id = s.climb_id)),
k as (select *, row_number() over (partition by user_id order by score desc, climb_id) as rank from c)
select k.user_id, cast(k.rank as integer) as rank, k.climb_id, k.score,
       cat.climb_name || ' ' || coalesce(cat.climb_grade, '') as title
from k join route_catalog cat using (climb_id) where k.rank <= 20
"""


def popularity_list_exposure(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """How much exposure each route gets from the climbers' popularity top-n lists.

    Per listed route: the lists it appears in, the lists it heads, its best
    and mean rank, and its title.  A route-mean ranking shows the same few
    routes to almost everyone; this measures how concentrated the lists are
    (routes never listed do not appear).  The per-route counts are partial
    before the shuffle, so a route present in nearly every list costs one
    partial row per task.
    """
    top = popularity_top_n_unseen(spark, tables_dir, n)
    return (top.groupBy("climb_id", "title")
            .agg(F.count(F.lit(1)).alias("n_lists"), F.count_if(F.col("rank") == 1).alias("n_first"),
                 F.min("rank").alias("best_rank"), F.avg("rank").alias("mean_rank"))
            .select("climb_id", "title", "n_lists", "n_first", "best_rank", "mean_rank"))


POPULARITY_LIST_EXPOSURE_SQL = f"""
with t as ({POPULARITY_TOP_N_UNSEEN_SQL})
select climb_id, title, count(*) as n_lists, count(*) filter (where rank = 1) as n_first,
       min(rank) as best_rank, avg(rank) as mean_rank
from t group by climb_id, title
"""


def top_n_for_user_titles(spark: SparkSession, tables_dir: str, user_id: int = FOCUS_USER,
                          n: int = TOP_N) -> DataFrame:
    """Print-ready top-n list of unrated routes by mean rating for one climber, with ASCII titles."""
    ratings = R.rated(_ratings(spark, tables_dir))
    catalog = _catalog(spark, tables_dir)
    mine = ratings.where(F.col("user_id") == F.lit(user_id))
    scored = recommend.popularity_scores(ratings, catalog)
    top = recommend.top_n_for_one(scored, mine, n)
    out = top.join(recommend.catalog_ascii_titles(catalog), "climb_id").select("rank", "climb_id", "ascii_title")
    # A climber without any rating has no list (one cheap probe that stops at the first row).
    return out if not mine.isEmpty() else out.limit(0)


TOP_N_FOR_USER_TITLES_SQL = """
with r as (select * from climb_ratings where rating is not null),
s as (select climb_id, sum(rating::decimal(38,10))::double / count(*) as score from r
      where climb_id in (select climb_id from route_catalog)
      group by climb_id),
c as (select * from s where climb_id not in (select climb_id from r where user_id = 200000003)
      and exists (select 1 from r where user_id = 200000003)),
k as (select *, row_number() over (order by score desc, climb_id) as rank from c)
select cast(rank as integer) as rank, climb_id,
       regexp_replace(cat.climb_name || ' ' || coalesce(cat.climb_grade, ''), '[^\\x00-\\x7F]', '', 'g') as ascii_title
from k join route_catalog cat using (climb_id) where rank <= 20
"""


ROUTE_LOG_TO_RATINGS_INGEST_SQL = ROUTE_LOG_TO_RATINGS_SQL
"""The incremental ingest ends in the same table as the batch conversion."""

DAILY_LOG_COUNTS_SQL = """
with e as (select distinct on (entry_id) * from route_log order by entry_id),
s as (select cast(logged_at at time zone 'UTC' as date) as day, entry_id,
        (user_stars1 is not null and user_id1 is not null)::int + (user_stars2 is not null and user_id2 is not null)::int as n,
        case when user_stars1 is not null and user_id1 is not null then user_stars1 else 0 end
        + case when user_stars2 is not null and user_id2 is not null then user_stars2 else 0 end as s
      from e)
select day, count(*) as n_entries, sum(n)::bigint as n_ratings, sum(s) / nullif(sum(n), 0) as mean_stars
from s group by day
"""


def rating_drift_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and UTC year of the log: ratings given, their mean, and the change from the route's previous rated year.

    Entries count once (copies removed); a rating is a slot with stars and a
    user.  The change is null for a route's first rated year.
    """
    log = _log(spark, tables_dir, ["entry_id", "logged_at", "climb_id", "user_id1", "user_stars1",
                                    "user_id2", "user_stars2"])
    entries = logs.distinct_entries(log).withColumn("year", utc_year("logged_at"))
    slots = logs.slot_rows(entries, ["year"]).where(F.col("rating").isNotNull() & F.col("user_id").isNotNull())
    yearly = slots.groupBy("climb_id", "year").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        (F.sum(F.col("rating").cast("decimal(38,10)")).cast("double") / F.count(F.lit(1))).alias("mean_rating"))
    w = Window.partitionBy("climb_id").orderBy("year")
    return yearly.select("climb_id", "year", "n_ratings", "mean_rating",
                         (F.col("mean_rating") - F.lag("mean_rating").over(w)).alias("change"))


RATING_DRIFT_BY_YEAR_SQL = """
with e as (select distinct on (entry_id) * from route_log order by entry_id),
s as (select climb_id, cast(year(logged_at at time zone 'UTC') as integer) as year, user_stars1 as r from e
      where user_stars1 is not null and user_id1 is not null
      union all
      select climb_id, cast(year(logged_at at time zone 'UTC') as integer), user_stars2 from e
      where user_stars2 is not null and user_id2 is not null),
y as (select climb_id, year, count(*) as n_ratings, sum(r::decimal(38,10))::double / count(*) as mean_rating
      from s group by climb_id, year)
select climb_id, year, n_ratings, mean_rating,
       mean_rating - lag(mean_rating) over (partition by climb_id order by year) as change from y
"""


SIMILAR_ROUTES = 10


def similar_routes_top_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every route the ten most similar by the ratings of the climbers they share, for a 'climbers also liked' box."""
    means = R.mean_per_pair(R.rated(_ratings(spark, tables_dir)))
    return route_similarity.similar_routes(means.where(F.col("rating") > R.OBSERVED_ABOVE), SIMILAR_ROUTES)


SIMILAR_ROUTES_TOP_10_SQL = """
with m as (select climb_id, user_id, avg(rating) as r from climb_ratings where rating is not null group by all having r > 0.5),
l as (select climb_id, sqrt(sum(r * r)) as len from m group by climb_id),
p as (select a.climb_id, b.climb_id as similar_id, count(*) as n_common, sum(a.r * b.r) as dot
      from m a join m b on a.user_id = b.user_id and a.climb_id <> b.climb_id group by all having count(*) >= 2),
s as (select p.climb_id, similar_id, n_common, dot / (x.len * y.len) as sim
      from p join l x on x.climb_id = p.climb_id join l y on y.climb_id = similar_id)
select climb_id, cast(row_number() over (partition by climb_id order by round(sim, 6) desc, similar_id) as integer) as rank,
       similar_id, n_common, sim
from s qualify rank <= 10
"""


# ---------------------------------------------------------------- scores and features for other models

def fair_route_scores_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route scores corrected for strict and generous raters, and kept near the average while ratings are few.

    Writes the averaged ``pairs`` and the tables of each step of the solution under the run folder.
    """
    folder = run_folder(spark, "fair_route_scores_job", out_dir)
    pairs = write_table(R.mean_per_pair(_ratings(spark, tables_dir)).drop("n"), f"{folder}/pairs")
    return fair_scores.fair_scores(pairs, folder)


def rating_features_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every logged rating with what was known of its route and climber before it, for training without a look ahead.

    Copies of an entry count once.  Ratings of the same instant do not see each
    other.  Writes the training table, ``features``.
    """
    folder = run_folder(spark, "rating_features_job", out_dir)
    log = _log(spark, tables_dir, ["entry_id", "logged_at", "climb_id", "user_id1", "user_stars1", "user_id2", "user_stars2"])
    ratings = logs.slot_rows(logs.distinct_entries(log), ["entry_id", "logged_at"]).where("rating is not null and user_id is not null")
    rows = write_table(history.in_time_blocks(ratings, "logged_at", log.count()), f"{folder}/ratings")
    one, rating = F.lit(1), F.col("rating")
    rows = history.with_earlier(rows, ["climb_id"], "logged_at", sums={"climb_n": one, "climb_total": rating})
    rows = history.with_earlier(rows, ["user_id"], "logged_at", sums={"user_n": one, "user_total": rating})
    rows = history.with_earlier(rows, ["user_id", "climb_id"], "logged_at",
                                latest={"own": F.struct("logged_at", "entry_id", "slot", "rating")})
    number = lambda side: F.coalesce(f"{side}_n", F.lit(0)).cast("bigint").alias(f"{side}_n")
    mean = lambda side: (F.col(f"{side}_total") / F.col(f"{side}_n")).alias(f"{side}_mean")
    return write_table(rows.select("entry_id", "slot", "logged_at", "climb_id", "user_id", "rating", number("climb"), mean("climb"),
                                   number("user"), mean("user"), F.col("own.rating").alias("own_last")), f"{folder}/features")


RATING_FEATURES_JOB_SQL = """
with e as (select distinct on (entry_id) * from route_log order by entry_id),
r as (select entry_id, 1 as slot, logged_at, climb_id, user_id1 as user_id, user_stars1 as rating from e
      union all select entry_id, 2, logged_at, climb_id, user_id2, user_stars2 from e),
k as (select * from r where rating is not null and user_id is not null)
select *, count(*) over climb as climb_n, avg(rating) over climb as climb_mean, count(*) over climber as user_n,
       avg(rating) over climber as user_mean, arg_max(rating, (logged_at, entry_id, slot)) over own as own_last
from k window
  climb as (partition by climb_id order by logged_at range between unbounded preceding and interval 1 microsecond preceding),
  climber as (partition by user_id order by logged_at range between unbounded preceding and interval 1 microsecond preceding),
  own as (partition by user_id, climb_id order by logged_at range between unbounded preceding and interval 1 microsecond preceding)
"""
