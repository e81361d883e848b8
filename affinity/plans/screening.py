"""Jobs for case review: conditions that go together, scores of newly arrived members, worklists, reasons and risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.operators import condition_rules, neighborhood, risk, roc
from affinity.operators.conditions import recorded_ids
from affinity.plans.members import CELLS_SQL, ROC_SQL, SCORES_SQL, MemberContext
from affinity.plans.outputs import run_folder, write_table
from affinity.sources.tables import NUM_CONDITIONS, condition_columns, read_table

RULE_SUPPORT = 0.005
"""Share of all members a comorbidity rule must cover."""

RULE_CONFIDENCE = 0.3

WORKLIST_CONDITIONS = 25
WORKLIST_MEMBERS = 100

EXPLAINED_CONDITIONS = 5
REASONS = 3

MERGE_TASKS = 64
"""Tasks that merge the partial lists of one condition before the last one does."""


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hcc_id, title), at most one row per condition."""
    return F.broadcast(read_table(spark, tables_dir, "condition_labels").select(
        F.col("hcc_id").cast("int").alias("hcc_id"), F.col("hcc_title").alias("title")))


def comorbidity_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which conditions make another one likely, as rules with support, confidence and lift, for comorbidity review.

    Writes the frequent condition sets the rules come from as ``frequent_sets`` under the run folder.
    """
    wide = MemberContext(spark, tables_dir).wide
    held = wide.select(recorded_ids(wide).alias("conditions"))
    folder = run_folder(spark, "comorbidity_rules", out_dir)
    sets = write_table(condition_rules.frequent_sets(held, RULE_SUPPORT), f"{folder}/frequent_sets")
    rules = condition_rules.condition_rules(sets, RULE_CONFIDENCE)
    return (rules.join(_titles(spark, tables_dir).withColumnRenamed("hcc_id", "consequent"), "consequent", "left")
            .select(F.array_join("antecedent", ",").alias("antecedent"), "consequent", "title", "n_both", "support",
                    "confidence", "lift"))


def new_member_scoring_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score newly arrived members for every condition they lack against the known population.

    Writes the population's model (``population_model``, ``condition_weights``)
    and the ``scores`` under the run folder.  Scoring the next arrivals needs
    the model only, not the population's pairs.
    """
    folder = run_folder(spark, "new_member_scoring_job", out_dir)
    population = MemberContext(spark, tables_dir, cache=True, hold_out=False)
    weights = write_table(population.weights, f"{folder}/condition_weights")
    model = write_table(neighborhood.population_model(population.profiles, weights), f"{folder}/population_model")
    recorded = F.when((F.col("flag") == 1) & F.col("hcc_id").between(1, NUM_CONDITIONS), F.col("hcc_id").cast("int"))
    arrived = (read_table(spark, tables_dir, "member_flags").groupBy("eci")
               .agg(F.collect_set(recorded).alias("conditions")))  # at most 254 of them
    scores = write_table(neighborhood.score_new_members(arrived, population.profiles, model, weights), f"{folder}/scores")
    population.release()
    return scores


NEW_MEMBER_SCORING_JOB_SQL = f"""with {CELLS_SQL},
n as (select count(*)::double as n from member_conditions),
ids as (select range::integer as hcc_id from range(1, 255)),
w as (select ids.hcc_id, count(c.eci) / (select n from n) as base, case when count(c.eci) > 0 then ln((select n from n) / count(c.eci)) else 0 end as w
      from ids left join cells c using (hcc_id) group by ids.hcc_id),
fresh as (select distinct eci, cast(hcc_id as integer) as hcc_id from member_flags where flag = 1 and hcc_id between 1 and 254),
pn as (select eci, sqrt(sum(w * w)) as norm from cells join w using (hcc_id) group by eci having norm > 0),
fn as (select eci, sqrt(sum(w * w)) as norm from fresh join w using (hcc_id) group by eci having norm > 0),
sim as (select a.eci as u, b.eci as v, sum(w * w) / any_value(fn.norm) / any_value(pn.norm) as sim
        from fresh a join cells b on a.hcc_id = b.hcc_id and a.eci <> b.eci join w on w.hcc_id = a.hcc_id
        join fn on fn.eci = a.eci join pn on pn.eci = b.eci where w > 0 group by all),
num as (select u, hcc_id, sum(sim) as num from sim join cells on cells.eci = v group by all),
den as (select u, sum(sim) as den from sim group by u)
select m.eci, ids.hcc_id, base + (1 - base) * coalesce(num, 0) / den as score
from (select distinct eci from member_flags) m cross join ids join w using (hcc_id)
left join den on den.u = m.eci left join num on num.u = m.eci and num.hcc_id = ids.hcc_id
where not exists (select 1 from fresh f where f.eci = m.eci and f.hcc_id = ids.hcc_id)
"""


def likeliest_members(scores: DataFrame, k: int, merge_tasks: int = MERGE_TASKS) -> DataFrame:
    """``scores`` (hcc_id, eci, score) cut to the ``k`` highest of each condition, with their ``rank``.

    Scores are compared to 6 decimals, ties go to the smaller eci.  The few
    conditions hold nearly all members each, so lists are merged in two steps:
    every task passes on at most k rows per condition, first to one of several
    tasks for the condition, and these to the last one.
    """
    order = [F.round("score", 6).desc(), F.col("eci")]
    part = F.pmod(F.xxhash64("eci"), F.lit(merge_tasks))
    first = F.row_number().over(Window.partitionBy("hcc_id", "part").orderBy(*order))
    merged = scores.withColumn("part", part).withColumn("rank", first).where(F.col("rank") <= k).drop("part", "rank")
    last = F.row_number().over(Window.partitionBy("hcc_id").orderBy(*order))
    return merged.withColumn("rank", last.cast("int")).where(F.col("rank") <= k)


def condition_worklist_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 100 members most likely to have each of the 25 best predicted conditions unrecorded, for case review.

    How well a condition is predicted is measured on held-out cells; the scores
    of the list then use every recorded cell.  Writes the ``worklist`` table.
    """
    folder = run_folder(spark, "condition_worklist_job", out_dir)
    tested = MemberContext(spark, tables_dir, cache=True)
    aucs = roc.auc(roc.roc_curve(roc.evaluation_cells(tested.scores())))
    best = (aucs.where("auc is not null").orderBy(F.desc("auc"), "hcc_id").limit(WORKLIST_CONDITIONS).select("hcc_id", "auc"))
    best = write_table(best, f"{folder}/conditions")
    tested.release()

    members = MemberContext(spark, tables_dir, cache=True, hold_out=False)
    chosen = [row.hcc_id for row in best.collect()]  # 25 ids, so that only their cells are scored
    scores = members.scores().where(F.col("hcc_id").isin(chosen) & ~F.col("is_train") & F.col("score").isNotNull())
    worklist = (likeliest_members(scores.select("hcc_id", "eci", "score"), WORKLIST_MEMBERS)
                .join(F.broadcast(best), "hcc_id").join(_titles(spark, tables_dir), "hcc_id", "left")
                .select("hcc_id", "rank", "eci", "score", "auc", "title"))
    written = write_table(worklist, f"{folder}/worklist")
    members.release()
    return written


_ALL_TRAIN_SQL = SCORES_SQL.replace("select eci, hcc_id,\n  cast(", "select eci, hcc_id, false and cast(")

CONDITION_WORKLIST_JOB_SQL = f"""with
best as (with {ROC_SQL} select hcc_id, auc from aucs where auc is not null order by auc desc, hcc_id limit 25),
s as (with {_ALL_TRAIN_SQL} select eci, hcc_id, score from scores where not recorded and score is not null)
select s.hcc_id, cast(row_number() over (partition by s.hcc_id order by round(score, 6) desc, eci) as integer) as rank,
       eci, score, auc, hcc_title as title
from s join best using (hcc_id) left join condition_labels l on l.hcc_id = s.hcc_id qualify rank <= 100
"""


def propensity_reasons_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each member's 5 likeliest unrecorded conditions, with the 3 recorded ones that speak most for each.

    Lets a case reviewer judge a suggestion by what it rests on.  Writes the
    ``likeliest`` conditions and the ``reasons``.
    """
    folder = run_folder(spark, "propensity_reasons_job", out_dir)
    members = MemberContext(spark, tables_dir, cache=True, hold_out=False)
    order = Window.partitionBy("eci").orderBy(F.round("score", 6).desc(), "hcc_id")
    likeliest = (members.scores().where("not is_train and score is not null").select("eci", "hcc_id", "score")
                 .withColumn("condition_rank", F.row_number().over(order)).where(F.col("condition_rank") <= EXPLAINED_CONDITIONS))
    likeliest = write_table(likeliest, f"{folder}/likeliest")
    titles = _titles(spark, tables_dir)
    found = (neighborhood.reasons(likeliest, members.profiles, members.weights, REASONS)
             .join(titles, "hcc_id", "left")
             .join(titles.select(F.col("hcc_id").alias("reason_id"), F.col("title").alias("reason_title")), "reason_id", "left")
             .select("eci", "condition_rank", "hcc_id", "title", "score", "reason_rank", "reason_id", "reason_title", "weight"))
    written = write_table(found, f"{folder}/reasons")
    members.release()
    return written


PROPENSITY_REASONS_JOB_SQL = f"""with {_ALL_TRAIN_SQL},
top as (select eci, hcc_id, score, cast(row_number() over (partition by eci order by round(score, 6) desc, hcc_id) as integer) as condition_rank
        from scores where not recorded and score is not null qualify condition_rank <= 5),
m as (select a.hcc_id as k, b.hcc_id as h, sum(inv_norm) as m from train a join train b using (eci) join norms2 using (eci) group by all),
why as (select top.*, m.k as reason_id, w.idf * w.idf * m.m * n.inv_norm / den.den as weight
        from top join train t using (eci) join m on m.k = t.hcc_id and m.h = top.hcc_id
        join weights w on w.hcc_id = m.k join norms2 n on n.eci = top.eci join den on den.eci = top.eci)
select eci, condition_rank, why.hcc_id, l.hcc_title as title, score,
       cast(row_number() over (partition by eci, why.hcc_id order by round(weight, 6) desc, reason_id) as integer) as reason_rank,
       reason_id, r.hcc_title as reason_title, weight
from why left join condition_labels l on l.hcc_id = why.hcc_id left join condition_labels r on r.hcc_id = reason_id
where weight > 0 qualify reason_rank <= 3
"""


def risk_score_audit_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The risk score that each member's conditions explain, and how far the supplied one is off.

    What a condition adds is estimated from all members with a usable score.
    Writes it as ``condition_weights`` (hcc_id, weight), with the base value of
    a member without conditions as condition 0.
    """
    wide = read_table(spark, tables_dir, "member_conditions", ["eci", "hcc_raf", *condition_columns()])
    members = wide.select("eci", F.col("hcc_raf").alias("score"), recorded_ids(wide).alias("conditions"))
    base, weights = risk.fit_weights(members)
    folder = run_folder(spark, "risk_score_audit_job", out_dir)
    write_table(spark.createDataFrame(list(enumerate([base, *weights])), "hcc_id int, weight double"), f"{folder}/condition_weights")
    gap = F.when(risk.finite(F.col("score")), F.col("score") - F.col("expected"))
    return (members.withColumn("expected", risk.explained(F.col("conditions"), base, weights))
            .select("eci", F.col("score").alias("hcc_raf"), "expected", gap.alias("gap")))
