"""Jobs on member condition data: reshaping, hold-out, inverse-frequency
neighbourhood scores and their per-condition ROC / AUC evaluation.

All scoring jobs share one definition of the inputs (:class:`MemberContext`):
recorded cells of the wide matrix, the held-out tenth of them (digit 0 of
the MD5 rule), condition weights over all members, and member norms.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.functions.hashing import split_digit, three_way_split
from affinity.operators import condition_sets
from affinity.operators import conditions as CN
from affinity.operators import neighborhood as NB
from affinity.operators import roc as ROC
from affinity.operators import similarity as SIM
from affinity.operators.indexing import dense_id_map
from affinity.plans.outputs import run_folder, write_table
from affinity.sources.csv import EXACT_CSV, read_csv, write_csv
from affinity.sources.tables import NUM_CONDITIONS, condition_columns, read_table

CLASSIFY_THRESHOLD = 0.5


@dataclass
class MemberContext:
    """Inputs of the neighbourhood jobs, built once per job from the wide matrix."""

    spark: SparkSession
    tables_dir: str
    cache: bool = False
    """Keep the shared inputs while a job that materialises its result runs; such
    jobs call :meth:`release` when done.  Lazy results leave caching to the caller."""

    hold_out: bool = True
    """Hold out a tenth of the recorded cells for evaluation; without it every recorded cell is a train cell."""

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.cache:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self.__dict__.setdefault("_kept", []).append(df)
        return df

    def release(self) -> None:
        for df in self.__dict__.pop("_kept", []):
            df.unpersist()

    @cached_property
    def wide(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "member_conditions", ["eci", *condition_columns()])

    @cached_property
    def members(self) -> DataFrame:
        return self.wide.select("eci")

    @cached_property
    def n_members(self) -> int:
        return self.members.count()

    @cached_property
    def cells(self) -> DataFrame:
        """Recorded cells; with ``cache`` kept (memory, then disk) because every later step reads them."""
        cells = CN.recorded_cells(self.wide)
        return self._keep(cells if self.hold_out else cells.withColumn("held_out", F.lit(False)))

    @cached_property
    def weights(self) -> DataFrame:
        weights = SIM.condition_weights(self.cells, self.n_members)
        # One row per condition; every later step reads them, so the matrix is read for them only once.
        return self.spark.createDataFrame(weights.collect(), weights.schema)

    @cached_property
    def norms(self) -> DataFrame:
        return SIM.member_norms(self.members, self.cells, self.weights)

    @cached_property
    def profiles(self) -> DataFrame:
        """One row per member; kept because scoring reads it in several branches."""
        return self._keep(NB.member_profiles(self.members, self.cells, self.weights))

    def scores(self, score_members: DataFrame | None = None) -> DataFrame:
        return NB.neighborhood_scores(self.profiles, self.weights, score_members)


def _labels(spark, d):
    return read_table(spark, d, "condition_labels")


# ---------------------------------------------------------------- reshaping and hold-out

def member_conditions_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member and recorded condition of the wide matrix."""
    return CN.wide_to_long(MemberContext(spark, tables_dir).wide)


CELLS_SQL = """
cells as (
  select eci, cast(substr(k, 4) as integer) as hcc_id from (
    unpivot (select eci, columns('^hcc[0-9]+$') from member_conditions) on columns('^hcc[0-9]+$') into name k value f)
  where f = 1),
hcells as (select eci, hcc_id,
  cast(('0x' || substr(md5('123123:' || eci || ':' || hcc_id), 1, 8))::bigint % 10 as integer) = 0 as held_out
  from cells)
"""

MEMBER_CONDITIONS_TO_LONG_SQL = f"with {CELLS_SQL} select eci, hcc_id from cells"


def member_flag_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded cells with held_out = (digit 0 of the MD5 of '123123:eci:hcc_id')."""
    return MemberContext(spark, tables_dir).cells


MEMBER_FLAG_HOLDOUT_SQL = f"with {CELLS_SQL} select eci, hcc_id, held_out from hcells"


def condition_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition id, its matrix/report name 'HCC<id>' and its title as stored."""
    labels = _labels(spark, tables_dir)
    return labels.select("hcc_id", F.concat(F.lit("HCC"), F.col("hcc_id").cast("string")).alias("item"),
                         F.col("hcc_title").alias("title"))


CONDITION_TITLES_SQL = "select hcc_id, 'HCC' || hcc_id as item, hcc_title as title from condition_labels"


def condition_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How common each condition is, how often unknown, and its title."""
    return CN.prevalence(MemberContext(spark, tables_dir).wide, _labels(spark, tables_dir))


CONDITION_PREVALENCE_SQL = """
with u as (
  select cast(substr(k, 4) as integer) as hcc_id, f
  from (select eci, columns('^hcc[0-9]+$') from member_conditions)
  unpivot include nulls (f for k in (columns('^hcc[0-9]+$')))),
n as (select count(*) as n from member_conditions)
select u.hcc_id, l.hcc_title as title, count(*) filter (where f = 1) as n_members,
       count(*) filter (where f is null) as n_unknown, count(*) filter (where f = 1) / (select n from n) as share
from u left join condition_labels l on l.hcc_id = u.hcc_id group by u.hcc_id, l.hcc_title
"""


def condition_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members holding each ordered pair of different conditions, and the pair's cosine."""
    return CN.cooccurrence(MemberContext(spark, tables_dir).wide)


CONDITION_COOCCURRENCE_SQL = f"""
with {CELLS_SQL},
s as (select hcc_id, count(*) as n from cells group by hcc_id),
b as (select a.hcc_id as hcc_a, b.hcc_id as hcc_b, count(*) as n_both
      from cells a join cells b on a.eci = b.eci and a.hcc_id <> b.hcc_id group by 1, 2)
select hcc_a, hcc_b, n_both, n_both / sqrt(sa.n * sb.n) as cosine
from b join s sa on sa.hcc_id = hcc_a join s sb on sb.hcc_id = hcc_b
"""


def member_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose supplied condition count disagrees with their flags, or with unknown cells."""
    wide = read_table(spark, tables_dir, "member_conditions", ["eci", "hcc_count", *condition_columns()])
    return CN.count_check(wide)


MEMBER_COUNT_CHECK_SQL = """
with u as (
  select eci, hcc_count, f
  from (select eci, hcc_count, columns('^hcc[0-9]+$') from member_conditions)
  unpivot include nulls (f for k in (columns('^hcc[0-9]+$')))),
c as (select eci, any_value(hcc_count) as hcc_count, cast(count(*) filter (where f = 1) as integer) as n_flags,
             cast(count(*) filter (where f is null) as integer) as n_unknown from u group by eci)
select eci, hcc_count, n_flags, n_unknown from c where hcc_count <> n_flags or n_unknown > 0
"""


def member_flags_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine report of long flags (unknown condition, conflicting or repeated pairs).

    Also writes ``clean_flags``: the flags whose condition has a label.
    """
    flags = read_table(spark, tables_dir, "member_flags")
    labels = _labels(spark, tables_dir)
    folder = run_folder(spark, "member_flags_validation", out_dir)
    write_table(CN.known_condition_flags(flags, labels), f"{folder}/clean_flags")
    return write_table(CN.flag_problems(flags, labels), f"{folder}/problems")


MEMBER_FLAGS_VALIDATION_SQL = """
with p as (select eci, hcc_id, count(*) as n_rows, count(distinct flag) as n_values from member_flags group by 1, 2)
select eci, hcc_id,
  case when hcc_id not in (select hcc_id from condition_labels) then 'unknown_condition'
       when n_values > 1 then 'conflicting_flags' else 'repeated' end as reason, n_rows
from p where hcc_id not in (select hcc_id from condition_labels) or n_values > 1 or n_rows > 1
"""


def implicit_flag_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long flag row with its split (train 0-5, validation 6-7, test 8-9 of the MD5 digit)."""
    flags = read_table(spark, tables_dir, "member_flags")
    return flags.select("eci", "hcc_id", "flag", three_way_split(split_digit("eci", "hcc_id")).alias("split"))


IMPLICIT_FLAG_SPLIT_SQL = """
select eci, hcc_id, flag,
  case when d < 6 then 'train' when d < 8 then 'validation' else 'test' end as split
from (select *, ('0x' || substr(md5('123123:' || eci || ':' || hcc_id), 1, 8))::bigint % 10 as d from member_flags)
"""


def id_map_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense INT ids 0..n-1 for the member ids of the long flags, by member id order."""
    flags = read_table(spark, tables_dir, "member_flags", ["eci"])
    return dense_id_map(flags, "eci", "dense_id")


ID_MAP_DENSE_SQL = """
select eci, cast(row_number() over (order by eci) - 1 as integer) as dense_id from (select distinct eci from member_flags)
"""


# ---------------------------------------------------------------- weights, norms, similarity

def condition_inverse_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per condition: train count, all count, base rate and inverse-frequency weight over all members."""
    return MemberContext(spark, tables_dir).weights


_WEIGHTS_SQL = f"""{CELLS_SQL},
n as (select count(*)::double as n from member_conditions),
ids as (select range::integer as hcc_id from range(1, 255)),
w as (select ids.hcc_id, count(h.eci) filter (where not h.held_out) as train_count, count(h.eci) as all_count
      from ids left join hcells h using (hcc_id) group by ids.hcc_id),
weights as (select hcc_id, train_count, all_count, train_count / (select n from n) as base_rate,
                   case when train_count > 0 then ln((select n from n) / train_count) else 0 end as idf from w),
train as (select eci, hcc_id from hcells where not held_out),
norms as (select m.eci, coalesce(sum(w.idf * w.idf), 0) as sq_norm from member_conditions m
          left join train t using (eci) left join weights w using (hcc_id) group by m.eci),
norms2 as (select eci, sq_norm, case when sq_norm > 0 then 1 / sqrt(sq_norm) else 0 end as inv_norm from norms)
"""

CONDITION_INVERSE_FREQUENCY_SQL = f"with {_WEIGHTS_SQL} select * from weights"


def member_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member the inverse-frequency weighted length of their train conditions (0 when none)."""
    return MemberContext(spark, tables_dir).norms


MEMBER_NORMS_SQL = f"with {_WEIGHTS_SQL} select eci, sq_norm, inv_norm from norms2"


def member_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse-frequency cosine similarity of all ordered member pairs sharing a weighted train condition."""
    ctx = MemberContext(spark, tables_dir)
    return condition_sets.member_similarity(ctx.cells, ctx.weights)


_SIM_SQL = f"""{_WEIGHTS_SQL},
sim as (select a.eci as u1, b.eci as u2, sum(w.idf * w.idf) * any_value(na.inv_norm) * any_value(nb.inv_norm) as sim
        from train a join train b on a.hcc_id = b.hcc_id and a.eci <> b.eci
        join weights w on w.hcc_id = a.hcc_id join norms2 na on na.eci = a.eci join norms2 nb on nb.eci = b.eci
        where w.idf > 0 group by a.eci, b.eci)
"""

MEMBER_SIMILARITY_SQL = f"with {_SIM_SQL} select u1, u2, sim from sim where sim > 0"


def similarity_for_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of each member with the member of the next larger id; null when a norm is 0."""
    ctx = MemberContext(spark, tables_dir)
    pairs = SIM.next_member_pairs(ctx.members)
    return SIM.similarity_for_pairs(pairs, ctx.cells, ctx.weights, ctx.norms)


SIMILARITY_FOR_PAIRS_SQL = f"""with {_WEIGHTS_SQL},
p as (select eci as u1, lead(eci) over (order by eci) as u2 from member_conditions),
d as (select p.u1, p.u2, sum(w.idf * w.idf) as dot from p join train a on a.eci = p.u1
      join train b on b.eci = p.u2 and b.hcc_id = a.hcc_id join weights w on w.hcc_id = a.hcc_id group by 1, 2)
select p.u1, p.u2, case when n1.sq_norm > 0 and n2.sq_norm > 0 then coalesce(d.dot, 0) / sqrt(n1.sq_norm * n2.sq_norm) end as sim
from p left join d using (u1, u2) join norms2 n1 on n1.eci = p.u1 join norms2 n2 on n2.eci = p.u2
where p.u2 is not null
"""


# ---------------------------------------------------------------- neighbourhood scores

def neighborhood_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propensity score of every member x condition cell (train cells 0, isolated members null)."""
    return MemberContext(spark, tables_dir).scores().select("eci", "hcc_id", "score")


SCORES_SQL = f"""{_SIM_SQL},
grid as (select m.eci, ids.hcc_id from member_conditions m, ids),
nb as (select s.u1 as eci, t.hcc_id, sum(s.sim) as num from sim s join train t on t.eci = s.u2 group by 1, 2),
den as (select u1 as eci, sum(sim) as den from sim group by 1),
scores as (
  select g.eci, g.hcc_id,
    case when t.eci is not null then 0.0
         when coalesce(den.den, 0) = 0 then null
         else round(w.base_rate + (1 - w.base_rate) * coalesce(nb.num, 0) / den.den, 12) end as score,
    t.eci is not null as is_train, coalesce(h.held_out, false) as held_out,
    (t.eci is not null or h.eci is not null) as recorded
  from grid g join weights w using (hcc_id)
  left join train t on t.eci = g.eci and t.hcc_id = g.hcc_id
  left join (select * from hcells where held_out) h on h.eci = g.eci and h.hcc_id = g.hcc_id
  left join nb on nb.eci = g.eci and nb.hcc_id = g.hcc_id
  left join den on den.eci = g.eci)
"""

NEIGHBORHOOD_SCORES_SQL = f"with {SCORES_SQL} select eci, hcc_id, score from scores"


def _score_table(scores: DataFrame) -> DataFrame:
    return scores.select(
        "eci", "hcc_id", (F.col("is_train") | F.col("held_out")).cast("int").alias("flag"),
        "held_out", "score")


def member_condition_scores_one(spark: SparkSession, tables_dir: str, member: int | None = None) -> DataFrame:
    """All 254 scored cells of one member (default: the smallest member id), neighbours from everyone."""
    ctx = MemberContext(spark, tables_dir)
    if member is None:
        member = ctx.members.agg(F.min("eci")).first()[0]
    one = ctx.members.where(F.col("eci") == F.lit(member))
    return _score_table(ctx.scores(one))


MEMBER_CONDITION_SCORES_ONE_SQL = f"""with {SCORES_SQL}
select eci, hcc_id, cast(recorded as integer) as flag, held_out, score from scores
where eci = (select min(eci) from member_conditions)
"""


def neighborhood_scoring_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every cell after holding out a tenth of the flags; writes ``scores`` and ``held_out`` tables."""
    ctx = MemberContext(spark, tables_dir, cache=True)
    folder = run_folder(spark, "neighborhood_scoring_job", out_dir)
    write_table(ctx.cells.where(F.col("held_out")).select("eci", "hcc_id"), f"{folder}/held_out")
    scores = write_table(_score_table(ctx.scores()), f"{folder}/scores")
    ctx.release()
    return scores


NEIGHBORHOOD_SCORING_JOB_SQL = f"""with {SCORES_SQL}
select eci, hcc_id, cast(recorded as integer) as flag, held_out, score from scores
"""


# ---------------------------------------------------------------- evaluation

def classify_at_threshold(spark: SparkSession, tables_dir: str, p: float = CLASSIFY_THRESHOLD) -> DataFrame:
    """Per condition: held-out positives, negatives, true and false positives and rates at score >= p."""
    cells = ROC.evaluation_cells(MemberContext(spark, tables_dir).scores())
    return ROC.rates_at(cells, p)


CLASSIFY_AT_THRESHOLD_SQL = f"""with {SCORES_SQL},
c as (select hcc_id, count(*) filter (where held_out) as positives, count(*) filter (where not recorded) as negatives,
             count(*) filter (where held_out and score >= 0.5) as tp,
             count(*) filter (where not recorded and score >= 0.5) as fp from scores group by hcc_id)
select hcc_id, positives, negatives, tp, fp, tp / nullif(positives, 0) as tpr, fp / nullif(negatives, 0) as fpr from c
"""


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per condition the (tpr, fpr) of the scores at thresholds k / 10000, k = 1..10000."""
    cells = ROC.evaluation_cells(MemberContext(spark, tables_dir).scores())
    return ROC.roc_curve(cells)


def _auc_rows(spark, tables_dir) -> DataFrame:
    cells = ROC.evaluation_cells(MemberContext(spark, tables_dir).scores())
    return ROC.auc(ROC.roc_curve(cells))


def auc_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per condition the area under its truncated ROC curve (3 decimals, half-even) and its title."""
    titles = _labels(spark, tables_dir).select(F.col("hcc_id").cast("int").alias("hcc_id"),
                                               F.col("hcc_title").alias("title"))
    return (_auc_rows(spark, tables_dir).join(F.broadcast(titles), "hcc_id", "left")
            .select("hcc_id", "title", "auc"))


def write_auc_report(auc_rows: DataFrame, path: str) -> DataFrame:
    """Write the AUC report as one CSV file: header ',AUC', then 'HCC<id>,<auc>' in id order, null as empty.

    The header is the first row of the same ordered output (its first field
    is the empty text), so the file is produced by one bounded 255-row write.
    """
    spark = auc_rows.sparkSession
    header = spark.createDataFrame([(0, "", "AUC")], "ord int, item string, auc string")
    body = auc_rows.select(F.col("hcc_id").cast("int").alias("ord"),
                           F.concat(F.lit("HCC"), F.col("hcc_id").cast("string")).alias("item"),
                           F.col("auc").cast("string").alias("auc"))
    ordered = header.unionByName(body).orderBy("ord").drop("ord")
    (ordered.coalesce(1).write.options(**EXACT_CSV).option("emptyValue", "")
     .option("header", "false").csv(path))
    return read_csv(spark, path, "item string, auc double", header=True)


def auc_report_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-condition AUC report written as a CSV file; returns the file's rows."""
    folder = run_folder(spark, "auc_report_csv", out_dir)
    return write_auc_report(_auc_rows(spark, tables_dir), f"{folder}/auc_csv")


def cf_auc_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Wide matrix to AUC report: writes the score and held-out tables, then the AUC CSV from them."""
    folder = run_folder(spark, "cf_auc_job", out_dir)
    scores = neighborhood_scoring_job(spark, tables_dir, folder)
    cells = scores.select("hcc_id", "score", F.col("held_out").alias("positive"),
                          (F.col("flag") == 0).alias("negative"))
    return write_auc_report(ROC.auc(ROC.roc_curve(cells)), f"{folder}/auc_csv")


ROC_SQL = f"""{SCORES_SQL},
b as (select hcc_id, held_out as pos, not recorded as neg,
        case when score is null then 0 else least(greatest(
          case when k1 / 10000::double > score then k1 - 1 else k1 end, 0), 10000) end as k
      from (select *, case when (k0 + 1) / 10000::double <= score then k0 + 1 else k0 end as k1
            from (select *, cast(floor(score * 10000) as bigint) as k0 from scores))),
tot as (select hcc_id, count(*) filter (where pos) as positives, count(*) filter (where neg) as negatives
        from b group by hcc_id),
hist as (select hcc_id, k, count(*) filter (where pos) as tp_k, count(*) filter (where neg) as fp_k
         from b where k > 0 group by hcc_id, k),
g as (select ids.hcc_id, ks.range::integer as k from ids, range(1, 10001) ks),
roc as (select g.hcc_id, g.k, g.k / 10000::double as threshold,
          sum(coalesce(tp_k, 0)) over (partition by g.hcc_id order by g.k desc) / nullif(tot.positives, 0) as tpr,
          sum(coalesce(fp_k, 0)) over (partition by g.hcc_id order by g.k desc) / nullif(tot.negatives, 0) as fpr
        from g left join hist using (hcc_id, k) left join tot using (hcc_id)),
area as (select hcc_id, round_even(-sum((fpr - pf) * (tpr + pt) / 2) filter (where k > 1), 3) as a,
                bool_or(tpr is null or fpr is null) as undefined
         from (select *, lag(fpr) over (partition by hcc_id order by k) as pf,
                         lag(tpr) over (partition by hcc_id order by k) as pt from roc) group by hcc_id),
aucs as (select hcc_id, case when undefined then null when a = 0 then 0.0 else a end as auc from area)
"""

ROC_CURVE_SQL = f"with {ROC_SQL} select hcc_id, k, threshold, tpr, fpr from roc"

AUC_BY_CONDITION_SQL = f"""with {ROC_SQL}
select a.hcc_id, l.hcc_title as title, a.auc from aucs a left join condition_labels l on l.hcc_id = a.hcc_id
"""

AUC_REPORT_CSV_SQL = f"with {ROC_SQL} select 'HCC' || hcc_id as item, auc from aucs"

CF_AUC_JOB_SQL = AUC_REPORT_CSV_SQL


def auc_by_prevalence_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well neighbourhood scores work for rare versus common conditions.

    Each condition falls in the band of its prevalence (members holding it /
    all members); per band: conditions, those with a defined AUC, the mean,
    minimum and maximum AUC and how many fall below 0.5.  Every band is
    listed, also an empty one.  Both sides of the join are one row per
    condition (254 at most); the cost is the AUC computation they summarise.
    """
    ctx = MemberContext(spark, tables_dir)
    share = CN.prevalence(ctx.wide, _labels(spark, tables_dir)).select("hcc_id", "share")
    return ROC.auc_by_band(share, _auc_rows(spark, tables_dir))


AUC_BY_PREVALENCE_BAND_SQL = f"""with {ROC_SQL},
prev as ({CONDITION_PREVALENCE_SQL}),
bands as (select band, share_from::double as share_from, share_to::double as share_to
          from (values (1, 0.0, 0.005), (2, 0.005, 0.01), (3, 0.01, 0.02), (4, 0.02, 0.05),
                       (5, 0.05, 0.10), (6, 0.10, 1.0)) t(band, share_from, share_to)),
per as (select p.hcc_id, a.auc,
          1 + (p.share >= 0.005)::int + (p.share >= 0.01)::int + (p.share >= 0.02)::int
            + (p.share >= 0.05)::int + (p.share >= 0.10)::int as band
        from prev p left join aucs a using (hcc_id))
select b.band, b.share_from, b.share_to, count(per.hcc_id) as n_conditions, count(per.auc) as n_with_auc,
       avg(per.auc) as mean_auc, min(per.auc) as min_auc, max(per.auc) as max_auc,
       count(*) filter (where per.auc < 0.5) as n_below_half
from bands b left join per using (band) group by b.band, b.share_from, b.share_to
"""


def score_matrix_wide(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the neighbourhood scores and the held-out cells as wide member x condition matrices.

    Writes two CSV files with a header (``ECI,HCC1,...,HCC254``): the score
    matrix (an undefined score is an empty field) and the held-out matrix
    (1 for a held-out cell, 0 otherwise), the layout of the wide input.
    The pivot has exactly the 254 known condition columns, so its width
    does not depend on the data; rows are grouped by member.  Returns the
    score matrix as written.
    """
    ctx = MemberContext(spark, tables_dir, cache=True)
    scores = ctx.scores().persist(StorageLevel.MEMORY_AND_DISK)
    ids = list(range(1, NUM_CONDITIONS + 1))
    folder = run_folder(spark, "score_matrix_wide", out_dir)

    def wide(value):
        pivoted = scores.groupBy("eci").pivot("hcc_id", ids).agg(F.first(value))
        return pivoted.select(F.col("eci").alias("ECI"), *[F.col(str(i)).alias(f"HCC{i}") for i in ids])

    write_csv(wide(F.col("held_out").cast("int")), f"{folder}/test_wide", header=True)
    write_csv(wide(F.col("score")), f"{folder}/scores_wide", header=True)
    scores.unpersist()
    ctx.release()
    schema = "ECI bigint, " + ", ".join(f"HCC{i} double" for i in ids)
    return read_csv(spark, f"{folder}/scores_wide", schema, header=True)


NEIGHBOURS_K = 10


def member_neighbours_top_k(spark: SparkSession, tables_dir: str, k: int = NEIGHBOURS_K) -> DataFrame:
    """Each member's k most similar members (ties by smaller eci), the neighbours behind their scores."""
    ctx = MemberContext(spark, tables_dir)
    return condition_sets.nearest_members(ctx.cells, ctx.weights, k)


MEMBER_NEIGHBOURS_TOP_K_SQL = f"""with {_SIM_SQL},
r as (select u1, u2, sim, row_number() over (partition by u1 order by round(sim, 12) desc, u2) as rank
      from sim where sim > 0)
select u1 as eci, cast(rank as integer) as rank, u2 as neighbour, sim from r where rank <= 10
"""
