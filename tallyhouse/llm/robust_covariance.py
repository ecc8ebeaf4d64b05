"""Per-group minimum covariance determinant (MCD) estimation, using only DataFrame operations.

The estimate is the mean and covariance of the fraction of a group's points whose covariance has the smallest
determinant. It is computed by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from two deterministic
initializations, the classical estimate and the median ball (Olive, 2004). Every covariance is regularized by adding
the identity, so a coordinate that is constant in a group still has nonzero variance; callers should scale their
features accordingly.

A C-step never sorts or collects a group's points. They are pre-aggregated into narrow distance bins before the
shuffle, and the bins are accumulated in order until the support fraction is reached.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, log1p, min_by, struct

from tallyhouse.llm.frames import stored
from tallyhouse.operators.joins import join_lookup

# Bins per unit of log squared distance.
BINS = 100

# The C-steps have converged when no log determinant changes by more than this.
TOLERANCE = 0.01

# The reweighting step uses all points within this chi-square quantile of the raw MCD estimate.
REWEIGHTING_QUANTILE = 0.975

GROUPS_PER_TASK = 20_000


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Return the chi-square quantile, using the Wilson-Hilferty approximation."""
    return dimensions * _cube_root_distribution(dimensions).inv_cdf(probability) ** 3


def _cube_root_distribution(dimensions: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dimensions), (2 / (9 * dimensions)) ** 0.5)


class RobustCovariance:
    """MCD estimator for points with coordinate columns ``x0``, ``x1``, ... and a non-null ``group`` column."""

    def __init__(
        self, dimensions: int, support_fraction: float = 0.6, max_steps: int = 12
    ):
        self._support = support_fraction
        self._max_steps = max_steps
        self._axes = range(dimensions)
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._moments = {"n": "1D"} | {f"s{i}": f"x{i}" for i in self._axes}
        self._moments |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}

    def fit(self, points: DataFrame, min_points: int, spread: str) -> DataFrame:
        """Return ``group`` and an ``estimate`` for ``squared_distance`` for each group of at least ``min_points`` rows.

        ``spread`` names a column that varies within a group, used to salt the join.
        """
        moment_aggs = [
            expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        ]
        median_aggs = [
            expr(f"percentile_approx(x{i}, 0.5, 200) AS median{i}") for i in self._axes
        ]
        stats = stored(
            points.groupBy("group")
            .agg(*moment_aggs, *median_aggs)
            .filter(col("n") >= min_points)
        )
        num_partitions = 1 + stats.count() // GROUPS_PER_TASK
        ball_fields = [f"median{i} AS m{i}" for i in self._axes] + [
            f"{int(i == j)}D AS p{i}_{j}" for i, j in self._pairs
        ]
        median_ball = stats.selectExpr(
            "group", "1 AS start", "double('inf') AS log_det", self._struct(ball_fields)
        )
        classical = self._estimate(stats.withColumn("start", lit(0)), share=None)
        estimates = stored(classical.union(median_ball).coalesce(num_partitions))

        def compute_distances(estimates_df: DataFrame) -> DataFrame:
            return join_lookup(
                points, estimates_df, ["group"], spread, "inner"
            ).withColumn("distance", self.squared_distance())

        for _ in range(self._max_steps):
            binned = compute_distances(estimates).withColumn(
                "bin", floor(log1p("distance") * BINS)
            )
            bin_moments = binned.groupBy(
                "group", "start", col("log_det").alias("before"), "bin"
            ).agg(*moment_aggs)
            updated = self._estimate(
                self._nearest_share(bin_moments), self._support, carry=["before"]
            )
            estimates = stored(updated.coalesce(num_partitions))
            if estimates.filter(
                F.abs(col("before") - col("log_det")) > TOLERANCE
            ).isEmpty():
                break

        best = estimates.groupBy("group").agg(
            min_by("estimate", struct("log_det", "start")).alias("estimate")
        )
        cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, len(self._axes))
        inliers = compute_distances(stored(best.coalesce(num_partitions))).filter(
            col("distance") <= cutoff
        )
        reweighted = self._estimate(
            inliers.groupBy("group", lit(0).alias("start")).agg(*moment_aggs),
            REWEIGHTING_QUANTILE,
        )
        return stored(reweighted.select("group", "estimate").coalesce(num_partitions))

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of each point from the ``estimate`` in its row."""
        deviations = [f"(x{i} - estimate.m{i})" for i in self._axes]
        terms = [
            f"{1 + (i != j)} * estimate.p{i}_{j} * {deviations[i]} * {deviations[j]}"
            for i, j in self._pairs
        ]
        return F.abs(expr(" + ".join(terms)))

    def _nearest_share(self, bin_moments: DataFrame) -> DataFrame:
        """Sum the moments of the nearest points. The boundary bin gets a fractional weight, which also handles ties."""
        window = Window.partitionBy("group", "start")
        preceding_count = F.sum("n").over(window.orderBy("bin")) - col("n")
        weight = least(
            (F.sum("n").over(window) * self._support - preceding_count) / col("n"),
            lit(1.0),
        )
        support_bins = bin_moments.withColumn("weight", weight).filter(
            col("weight") > 0
        )
        weighted_sums = [
            F.sum(col(name) * col("weight")).alias(name) for name in self._moments
        ]
        return support_bins.groupBy("group", "start", "before").agg(*weighted_sums)

    def _estimate(
        self, moments: DataFrame, share: float | None, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the mean, precision matrix and log determinant from moments of the central ``share`` of points."""
        correction = self._consistency(share) if share else 1.0
        means = [f"m{i}" for i in self._axes]
        covariances = [
            f"{correction}D * (s{i}_{j} / n - s{i} / n * s{j} / n) + {int(i == j)} AS a{i}_{j}"
            for i, j in self._pairs
        ]
        keys = ["group", "start", *carry]
        swept = moments.selectExpr(
            *keys,
            *[f"s{i} / n AS m{i}" for i in self._axes],
            *covariances,
            "0D AS log_det",
        )
        for k in self._axes:
            entries = [f"{self._swept(i, j, k)} AS a{i}_{j}" for i, j in self._pairs]
            swept = swept.selectExpr(
                *keys, *means, *entries, f"log_det + ln(a{k}_{k}) AS log_det"
            )
        precision = [f"-a{i}_{j} AS p{i}_{j}" for i, j in self._pairs]
        return swept.selectExpr(*keys, "log_det", self._struct(means + precision))

    @staticmethod
    def _swept(i: int, j: int, k: int) -> str:
        """Return the SQL for entry ``(i, j)`` after applying the sweep operator to pivot ``k``.

        Sweeping every pivot turns a symmetric matrix into its negated inverse.
        """
        pivot = f"a{k}_{k}"
        if k in (i, j):
            return f"-1 / {pivot}" if i == j else f"a{i}_{j} / {pivot}"
        return (
            f"a{i}_{j} - a{min(i, k)}_{max(i, k)} * a{min(j, k)}_{max(j, k)} / {pivot}"
        )

    @staticmethod
    def _struct(fields: list[str]) -> str:
        return f"struct({', '.join(fields)}) AS estimate"

    def _consistency(self, share: float) -> float:
        """Return the factor by which the central ``share`` of a normal distribution underestimates its covariance."""
        dimensions = len(self._axes)
        cutoff = chi_square_quantile(share, dimensions)
        return share / _cube_root_distribution(dimensions + 2).cdf(
            (cutoff / (dimensions + 2)) ** (1 / 3)
        )
