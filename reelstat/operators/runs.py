"""Benchmark run analytics: per-job summaries, speedups and Amdahl fits.

Inputs are tables covering any number of jobs, workloads and configurations. Every step is
an aggregate keyed by job or configuration; configuration tables are tiny, so the joins
between them are broadcast by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.numeric import clamp01
from reelstat.functions.timefn import seconds_between
from reelstat.sources import run_records as rr

CONFIG = ("workload", "engine", "executors")


def extract_results(
    lines: DataFrame, job: str = "job_id", order: str = "line_no", line: str = "line", strict: bool = False
) -> DataFrame:
    """Per job: whether any result line exists, and the fields of the one with the largest
    ``order``. Repeated lines need no dedupe: ``max_by`` and ``max`` ignore copies.

    With ``strict`` a job without a result line is an error (checked with one extra job)
    instead of a row flagged ``found = false``.
    """
    rec = rr.line_record(line)
    per_job = lines.select(job, order, rec.alias("_rec")).groupBy(job).agg(
        F.max(F.col("_rec").isNotNull()).alias("found"),
        F.max_by("_rec", F.when(F.col("_rec").isNotNull(), F.col(order))).alias("_rec"),
    )
    out = finish_records(per_job, [job, "found"])
    if strict:
        missing = out.filter(~F.col("found")).select(job).limit(5).collect()
        if missing:
            raise ValueError(f"no result line in the log of jobs {[r[0] for r in missing]}")
    return out


def finish_records(df: DataFrame, keep: Sequence[str], text: str = "_rec") -> DataFrame:
    parsed = df.withColumn("_r", rr.parse_record(text))
    return parsed.select(*keep, F.col("_r").isNotNull().alias("parsed"), *rr.record_columns("_r"))


def summarize_runs(runs: DataFrame, job: str = "job_id", run: str = "run_id") -> DataFrame:
    """Per job: run count, non-null timings in run order, their mean and the last run's rows.

    Exact copies of a run collapse in ``collect_set``; one shuffle keyed by job.
    """
    entry = F.struct("run_number", F.col(run).alias("run_id"), "seconds", "result_rows")
    grouped = runs.groupBy(job, *CONFIG).agg(F.array_sort(F.collect_set(entry)).alias("_runs"))
    timed = F.filter("_runs", lambda r: r["seconds"].isNotNull())
    seconds = F.transform(timed, lambda r: r["seconds"])
    total = F.aggregate(seconds, F.lit(0.0), lambda acc, x: acc + x)
    return grouped.select(
        job,
        *CONFIG,
        F.size("_runs").cast("bigint").alias("runs"),
        seconds.alias("runs_seconds"),
        F.when(F.size(seconds) > 0, total / F.size(seconds)).alias("average_seconds"),
        F.element_at("_runs", -1)["result_rows"].alias("result_rows"),
    )


def engine_label(engine: str | Column = "engine", executors: str | Column = "executors") -> Column:
    e = F.col(engine) if isinstance(engine, str) else engine
    n = F.col(executors) if isinstance(executors, str) else executors
    return F.when(e == "pandas", F.lit("Pandas")).otherwise(F.format_string("PySpark (%d executor)", n))


def config_means(summary: DataFrame) -> DataFrame:
    """Mean of the jobs' average_seconds per (workload, engine, executors), nulls ignored."""
    return summary.groupBy(*CONFIG).agg(F.avg("average_seconds").alias("average_seconds"))


def speedup(summary: DataFrame, baseline_engine: str = "pandas") -> DataFrame:
    """Each configuration's mean time and the baseline's mean divided by it."""
    means = config_means(summary)
    base = (
        means.filter(F.col("engine") == baseline_engine)
        .groupBy("workload")
        .agg(F.avg("average_seconds").alias("_base"))
    )
    joined = means.join(base, "workload", "left")
    return joined.select(
        *CONFIG,
        engine_label().alias("label"),
        "average_seconds",
        F.try_divide(F.col("_base"), F.col("average_seconds")).alias("speedup_vs_baseline"),
    )


def amdahl_fraction(s: Column, n: int | Column = 2) -> Column:
    """Parallel fraction implied by speedup ``s`` on ``n`` workers, clamped to [0, 1]; 0 when
    ``s <= 0``. ``f = (1 - 1/s) / (1 - 1/n)``."""
    n_col = F.lit(n) if isinstance(n, int) else n
    raw = (F.lit(1.0) - F.try_divide(F.lit(1.0), s)) / (F.lit(1.0) - F.lit(1.0) / n_col)
    return F.when(s.isNull(), F.lit(None)).when(s <= 0, F.lit(0.0)).otherwise(clamp01(raw))


def amdahl_prediction(f: Column, n: int = 2) -> Column:
    return F.lit(1.0) / ((F.lit(1.0) - f) + f / F.lit(float(n)))


def pivot_times(speedups: DataFrame, engine: str = "pyspark", counts: Sequence[int] = (1, 2)) -> DataFrame:
    """Per workload, the mean time of ``engine`` at each executor count in ``counts``."""
    aggs = [
        F.max(F.when((F.col("engine") == engine) & (F.col("executors") == n), F.col("average_seconds"))).alias(f"t{n}")
        for n in counts
    ]
    return speedups.groupBy("workload").agg(*aggs)


def amdahl(speedups: DataFrame) -> DataFrame:
    """Per workload: one-to-two-executor speedup, parallel fraction and Amdahl's prediction."""
    t = pivot_times(speedups)
    s = F.when(F.col("t2") != 0, F.col("t1") / F.col("t2"))
    f = amdahl_fraction(F.col("speedup"))
    return t.select("workload", s.alias("speedup")).select("workload", "speedup", f.alias("parallel_fraction")).select(
        "workload", "speedup", "parallel_fraction", amdahl_prediction(F.col("parallel_fraction")).alias("theoretical_speedup")
    )


def scaling_curve(speedups: DataFrame, engine: str = "pyspark") -> DataFrame:
    """Per workload and executor count n >= 2: speedup over one executor and implied fraction."""
    spark_rows = speedups.filter(F.col("engine") == engine)
    one = spark_rows.filter(F.col("executors") == 1).select("workload", F.col("average_seconds").alias("t1"))
    many = spark_rows.filter(F.col("executors") >= 2).select("workload", "executors", F.col("average_seconds").alias("tn"))
    s = F.when(F.col("t1").isNotNull() & (F.col("tn") != 0), F.col("t1") / F.col("tn"))
    out = many.join(one, "workload", "left").select("workload", "executors", s.alias("speedup"))
    return out.withColumn("parallel_fraction", amdahl_fraction(F.col("speedup"), F.col("executors").cast("double")))


def warm_summary(runs: DataFrame, run: str = "run_id") -> DataFrame:
    """Per configuration: jobs, mean cold (first) run and mean warm run, and their ratio."""
    once = runs.select(run, "job_id", *CONFIG, "run_number", "seconds").dropDuplicates([run])
    # Failed runs have no time; their jobs and configurations still count.
    timed = F.col("seconds").isNotNull()
    cold = timed & (F.col("run_number") == 1)
    warm = timed & (F.col("run_number") >= 2)
    # Per job first, then per configuration: the job count needs no distinct aggregate.
    per_job = once.groupBy(*CONFIG, "job_id").agg(
        F.sum(F.when(cold, F.col("seconds"))).alias("_cs"),
        F.count(F.when(cold, F.lit(1))).alias("_cn"),
        F.sum(F.when(warm, F.col("seconds"))).alias("_ws"),
        F.count(F.when(warm, F.lit(1))).alias("_wn"),
    )
    out = per_job.groupBy(*CONFIG).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.try_divide(F.sum("_cs"), F.sum("_cn")).alias("cold_seconds"),
        F.try_divide(F.sum("_ws"), F.sum("_wn")).alias("warm_seconds"),
    )
    return out.withColumn("cold_to_warm", F.try_divide(F.col("cold_seconds"), F.col("warm_seconds")))


def benchmark_summary(records: DataFrame) -> DataFrame:
    """Per workload: pandas and Spark mean times, speedups over pandas, the 1-to-2-executor
    speedup, the parallel fraction and Amdahl's prediction. ``records`` holds ``workload``
    and the run-record fields."""
    def mean_of(cond: Column, name: str) -> Column:
        return F.avg(F.when(cond, F.col("average_seconds"))).alias(name)

    t = records.groupBy("workload").agg(
        mean_of(F.col("engine") == "pandas", "pandas_seconds"),
        mean_of((F.col("engine") == "pyspark") & (F.col("executors") == 1), "spark1_seconds"),
        mean_of((F.col("engine") == "pyspark") & (F.col("executors") == 2), "spark2_seconds"),
    )
    def ratio(a: str, b: str) -> Column:
        return F.when(F.col(b) != 0, F.col(a) / F.col(b))

    out = t.select(
        "workload",
        "pandas_seconds",
        "spark1_seconds",
        "spark2_seconds",
        ratio("pandas_seconds", "spark1_seconds").alias("speedup1"),
        ratio("pandas_seconds", "spark2_seconds").alias("speedup2"),
        ratio("spark1_seconds", "spark2_seconds").alias("spark_speedup"),
    )
    out = out.withColumn("parallel_fraction", amdahl_fraction(F.col("spark_speedup")))
    return out.withColumn("amdahl_speedup", amdahl_prediction(F.col("parallel_fraction")))


def outlier_jobs(runs: DataFrame, factor: float = 1.25, accuracy: int = 10_000, run: str = "run_id") -> DataFrame:
    """Jobs whose mean warm run (run_number >= 2) exceeds ``factor`` times the median of the
    warm means of all jobs of the same configuration.

    The median is ``percentile_approx`` (rank error at most 1/accuracy), so a configuration
    with millions of jobs keeps a fixed-size sketch instead of all its values in one task.
    """
    once = runs.select(run, "job_id", *CONFIG, "run_number", "seconds").dropDuplicates([run])
    warm = once.filter((F.col("run_number") >= 2) & F.col("seconds").isNotNull())
    per_job = warm.groupBy(*CONFIG, "job_id").agg(F.avg("seconds").alias("warm_seconds"))
    medians = per_job.groupBy(*CONFIG).agg(F.percentile_approx("warm_seconds", 0.5, accuracy).alias("median_warm_seconds"))
    joined = per_job.join(medians, list(CONFIG))
    return joined.filter(F.col("warm_seconds") > F.lit(factor) * F.col("median_warm_seconds")).select(
        "job_id",
        *CONFIG,
        "warm_seconds",
        "median_warm_seconds",
        (F.col("warm_seconds") / F.col("median_warm_seconds")).alias("ratio"),
    )


def log_report(lines: DataFrame, job: str = "job_id") -> DataFrame:
    """Per job, what its driver log tells: executors, start-up time, lost tasks, printed run times
    and whether it left a result record.

    A run line reads ``Spark run 2: 3.5 s`` or ``Pandas run 2: 3.5 s``. If a run is printed
    twice, the later line counts.
    """
    run = F.regexp_extract("line", r"\A\uFEFF?(?:Spark|Pandas) run ([0-9]{1,9}): [0-9]+(?:\.[0-9]+)? s\r?\z", 1)
    seconds = F.regexp_extract("line", r" run [0-9]{1,9}: ([0-9]+(?:\.[0-9]+)?) s", 1).cast("double")
    registered, lost = F.col("line").contains("Registered executor"), F.col("line").contains("Lost task")
    own = lines.select(job, "line_no", "line", "logged_at").dropDuplicates([job, "line_no"])
    marked = own.select(job, "line_no", "logged_at", registered.alias("_up"), lost.alias("_lost"), F.when(run != "", run.cast("bigint")).alias("_run"), seconds.alias("_s"))
    events = marked.groupBy(job).agg(
        F.count_if("_up").alias("executors_registered"),
        seconds_between(F.min(F.when(F.col("_up"), F.col("logged_at"))), F.min("logged_at")).alias("startup_seconds"),
        F.count_if("_lost").alias("lost_tasks"),
    )
    latest = marked.filter(F.col("_run").isNotNull()).groupBy(job, "_run").agg(F.max_by("_s", "line_no").alias("_s"))
    runs_seconds = F.transform(F.array_sort(F.collect_list(F.struct("_run", "_s"))), lambda r: r["_s"])
    timed = latest.groupBy(job).agg(runs_seconds.alias("runs_seconds"))
    records = extract_results(own).select(job, F.col("parsed").alias("has_record"))
    found = events.join(timed, job, "left").join(records, job, "left")
    listed = F.coalesce("runs_seconds", F.array().cast("array<double>"))
    total = F.aggregate(listed, F.lit(0.0), lambda a, x: a + x)
    return found.select(
        job, "executors_registered", "startup_seconds", "lost_tasks", listed.alias("runs_seconds"),
        F.when(F.size(listed) > 0, total / F.size(listed)).alias("average_seconds"), F.coalesce("has_record", F.lit(False)).alias("has_record"),
    )
