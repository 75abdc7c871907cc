"""Check failure analysis: failure rates, flaky checks, co-failures and breakages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import is_failure, name_or_unknown
from queuelens.functions.times import seconds_to_minutes, seconds_between
from queuelens.operators.graphs import connected_components
from queuelens.operators.joins import with_group_totals
from queuelens.operators.ordered import Total, row_count, with_running_totals
from queuelens.operators.pairs import find_cooccurring_pairs
from queuelens.sinks.workspace import checkpoint_rows
from queuelens.sources.history import CHECK_NAME_KEY, COMMIT_KEY, QUEUE_KEY
from queuelens.sources.tables import read_table

# Maps each count column of `check_failure_rates` to the conclusion it counts.
COUNTED_CONCLUSIONS = {
    "succeeded": "SUCCESS",
    "failed": "FAILURE",
    "cancelled": "CANCELLED",
    "skipped": "SKIPPED",
}

# Two checks are linked if the Jaccard similarity of their failed commits is at least 1 / LINK_RATIO_DENOMINATOR.
LINK_RATIO_DENOMINATOR = 5
BREAKAGE_MIN_COMMITS = 2


def _normalise_checks(checks: DataFrame) -> DataFrame:
    return checks.withColumns(
        {
            "check_name": name_or_unknown("check_name"),
            "conclusion": F.upper("conclusion"),
        }
    )


def check_failure_rates(checks: DataFrame) -> DataFrame:
    """Compute how often each check passes, fails, is cancelled or is skipped in each repository."""
    return (
        _normalise_checks(checks)
        .filter("upper(status) = 'COMPLETED'")
        .select("repository", "commit_sha", "check_name", "completed_at", "conclusion")
        .distinct()
        .groupBy("repository", "check_name")
        .agg(
            F.expr("count(*) AS results"),
            *(
                F.expr(f"count_if(conclusion = '{value}') AS {name}")
                for name, value in COUNTED_CONCLUSIONS.items()
            ),
        )
        .selectExpr(
            "*",
            "results - succeeded - failed - cancelled - skipped AS other_results",
            "try_divide(failed, succeeded + failed) AS failure_rate",
        )
    )


def flaky_checks(checks: DataFrame) -> DataFrame:
    """Find checks that fail and then pass on the same commit.

    A success follows a failure if and only if the last success follows the first failure, so two
    aggregates avoid a join between failures and successes.
    """
    return (
        _normalise_checks(checks)
        .groupBy("repository", "check_name", "commit_sha")
        .agg(
            F.expr("bool_or(conclusion = 'FAILURE') AS failed"),
            F.expr(
                "min(completed_at) FILTER (WHERE conclusion = 'FAILURE') AS first_failure_end"
            ),
            F.expr(
                "max(started_at) FILTER (WHERE conclusion = 'SUCCESS') AS last_success_start"
            ),
        )
        .groupBy("repository", "check_name")
        .agg(
            F.expr("count(*) AS commits"),
            F.expr("count_if(failed) AS failed_commits"),
            F.expr(
                "count_if(last_success_start >= first_failure_end) AS flaky_commits"
            ),
        )
        .filter("flaky_commits > 0")
        .withColumn("flake_rate", F.expr("flaky_commits / commits"))
    )


def _distinct_failures(checks: DataFrame) -> DataFrame:
    """Return distinct failing (check, commit) pairs, checkpointed because this small subset is read several times."""
    failed_checks = _normalise_checks(checks.filter(is_failure("conclusion")))
    return checkpoint_rows(
        failed_checks.select("repository", "commit_sha", "check_name").distinct()
    )


def _cofailure_pairs(failures: DataFrame, group: str | None = None) -> DataFrame:
    return find_cooccurring_pairs(
        failures, ["repository"], basket="commit_sha", item="check_name", group=group
    ).selectExpr(
        "repository",
        "item_a AS check_a",
        "item_b AS check_b",
        "shared AS both_failed",
        "baskets_a AS a_failed",
        "baskets_b AS b_failed",
        "baskets_a + baskets_b - shared AS either_failed",
    )


def check_cofailures(checks: DataFrame) -> DataFrame:
    """Find pairs of checks that fail together on at least two commits, which suggests a shared cause."""
    pairs = _cofailure_pairs(_distinct_failures(checks))
    return pairs.withColumn("overlap", F.expr("both_failed / either_failed")).drop(
        "either_failed"
    )


def _names_with_representatives(failures: DataFrame) -> DataFrame:
    """Map each failing check to a representative (`delegate`): the smallest name with the same failed commits.

    Checks that fail on an identical set of two or more commits, such as the jobs of a build matrix, are linked
    to each other and to the same other checks, so only one needs to be paired. A check with a single failed
    commit represents itself. Commit sets are compared by a 128-bit fingerprint.
    """
    fingerprints = failures.groupBy("repository", "check_name").agg(
        F.expr("count(*) AS failed_commits"),
        F.expr(
            "array(bit_xor(xxhash64(0, commit_sha)), bit_xor(xxhash64(1, commit_sha))) AS fingerprint"
        ),
    )
    fingerprint_key = ["repository", "failed_commits", "fingerprint"]
    return with_group_totals(
        fingerprints,
        fingerprint_key,
        ["check_name"],
        {"first_twin": Total("min", "check_name")},
    ).selectExpr(
        "repository",
        "check_name",
        "failed_commits",
        "if(failed_commits >= 2, first_twin, check_name) AS delegate",
    )


def _pivot_edges(failures: DataFrame) -> DataFrame:
    """Find a subset of edges from co-failures with one pivot check per commit, without generating all pairs.

    The pivot is the check with the most co-failing checks on average, as it is likely to be central to its group.
    """
    with_commit_counts = with_group_totals(
        failures, COMMIT_KEY, ["check_name"], {"crowd": row_count()}
    )
    scored = with_group_totals(
        with_commit_counts,
        CHECK_NAME_KEY,
        ["commit_sha"],
        {"company": Total("sum", "crowd")},
    )
    pivot_agg = Total(
        "max", F.expr("struct(company / failed_commits, failed_commits, check_name)")
    )
    return (
        with_group_totals(
            checkpoint_rows(scored), COMMIT_KEY, ["check_name"], {"pivot": pivot_agg}
        )
        .filter("check_name != pivot.check_name")
        .selectExpr(
            "*",
            "check_name AS a",
            "pivot.check_name AS b",
            "failed_commits + pivot.failed_commits AS n",
        )
        .groupBy("repository", "a", "b", "n")
        .agg(F.count("*").alias("met"))
        .filter(f"met >= 2 AND met * {LINK_RATIO_DENOMINATOR} >= n - met")
    )


def _merge_linked_groups(check_groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge groups connected by `edges` and recompute the group sizes."""
    components = connected_components(edges, ["repository"]).withColumnRenamed(
        "node", "group_name"
    )
    regrouped = check_groups.join(
        components, ["repository", "group_name"], "left"
    ).selectExpr(
        *CHECK_NAME_KEY,
        "delegate",
        "failed_commits",
        "coalesce(component, group_name) AS group_name",
    )
    return with_group_totals(
        regrouped,
        ["repository", "group_name"],
        ["check_name"],
        {"group_size": row_count()},
    )


def failure_groups(checks: DataFrame) -> DataFrame:
    """Group each repository's checks into connected components of the co-failure graph.

    Representatives and pivot edges merge most of a large group in linear time. Checks are then paired
    only across groups.
    """

    def get_representative_failures(check_groups: DataFrame) -> DataFrame:
        return checkpoint_rows(
            failures.join(
                check_groups.filter("check_name = delegate AND failed_commits >= 2"),
                list(CHECK_NAME_KEY),
            )
        )

    failures = _distinct_failures(checks)
    initial_groups = checkpoint_rows(
        _names_with_representatives(failures).withColumn(
            "group_name", F.col("delegate")
        )
    )
    merged_groups = checkpoint_rows(
        _merge_linked_groups(
            initial_groups, _pivot_edges(get_representative_failures(initial_groups))
        )
    )
    grouped_failures = get_representative_failures(merged_groups).selectExpr(
        *COMMIT_KEY,
        "struct(group_name, check_name) AS check_name",
        "struct(group_size, group_name) AS family",
    )
    edges = (
        _cofailure_pairs(grouped_failures, group="family")
        .filter(f"both_failed * {LINK_RATIO_DENOMINATOR} >= either_failed")
        .selectExpr("repository", "check_a.group_name AS a", "check_b.group_name AS b")
    )
    return _merge_linked_groups(merged_groups, edges.distinct()).select(
        *CHECK_NAME_KEY, "group_name", "group_size", "failed_commits"
    )


def check_breakages(
    checks: DataFrame, min_commits: int = BREAKAGE_MIN_COMMITS
) -> DataFrame:
    """Find periods when a check failed on consecutive commits, with the time to recovery.

    Only the latest result per commit counts, so a successful rerun overrides a failure. Failures belong to
    the same breakage if and only if they share the same next success.
    """
    check_key = [*QUEUE_KEY, "check_name"]
    order_cols = ["completed_at", "commit_sha"]
    latest_results = (
        _normalise_checks(checks)
        .filter("completed_at IS NOT NULL AND conclusion IN ('SUCCESS', 'FAILURE')")
        .groupBy(*check_key, "commit_sha")
        .agg(
            F.expr("max(completed_at) AS completed_at"),
            F.expr(
                "max(completed_at) <=> max(completed_at) FILTER (WHERE conclusion = 'FAILURE') AS failed"
            ),
        )
    )
    next_success = Total("min", F.when(~F.col("failed"), F.struct(*order_cols)))
    return (
        with_running_totals(
            latest_results, check_key, order_cols, after={"recovery": next_success}
        )
        .filter("failed")
        .groupBy(*check_key, "recovery")
        .agg(
            F.min(F.struct(*order_cols)).alias("first"),
            F.count("*").alias("failed_commits"),
        )
        .filter(F.col("failed_commits") >= min_commits)
        .selectExpr(
            *check_key,
            "first.commit_sha AS first_commit_sha",
            "first.completed_at AS broken_at",
            "failed_commits",
            "recovery.completed_at AS recovered_at",
        )
        .withColumn(
            "recovery_minutes",
            seconds_to_minutes(seconds_between("broken_at", "recovered_at")),
        )
    )


def run_check_breakages(
    spark: SparkSession, data_dir: str, min_commits: int = BREAKAGE_MIN_COMMITS
) -> DataFrame:
    return check_breakages(read_table(spark, data_dir, "entry_checks"), min_commits)


def run_check_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_failure_rates(read_table(spark, data_dir, "entry_checks"))


def run_flaky_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return flaky_checks(read_table(spark, data_dir, "entry_checks"))


def run_check_cofailures(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_cofailures(read_table(spark, data_dir, "entry_checks"))


def run_failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_groups(read_table(spark, data_dir, "entry_checks"))
