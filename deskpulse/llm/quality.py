"""Quality rules and robust outlier rejection, all in built-in expressions.

Each text is reduced to counts; plain rules reject very short and very repetitive
texts. The others are judged against their peers: per language and source the
minimum-covariance-determinant estimate finds the centre and spread of the most
concentrated three quarters of the transformed statistics, and a text is rejected
when its squared Mahalanobis distance from that centre exceeds a cut-off. Junk
inflates an ordinary covariance until it hides itself; here it has no say.

The estimate repeats concentration steps: measure all distances, keep the nearest
three quarters, estimate again. Where they lead depends on the start, so they run from
three at once, the medians and both quartiles of the statistics, and the estimate whose
covariance has the smallest determinant is used.
Every step is a pair of mergeable aggregates, so a source with a third of all
texts is summed up in parallel. Covariances are blended with a declared typical
spread worth ``PRIOR_ROWS`` rows: small groups and constant statistics stay
usable without a special case.

Defined cases: null and wordless texts fail the base rules; a missing language or
source is a group of its own; repeated rows are judged alike; an empty table
gives an empty result.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.columns import SPACE_WORD, gram_hashes, group_key, let, packed, positions, unpacked, words
from deskpulse.session import shared_dir

KEPT_SHARE = 0.75
STEPS = 3
PRIOR_ROWS = 30
# Transformed statistics and the spread (standard deviation) assumed of each beforehand.
SPREADS = {"length": 1.5, "word_length": 0.15, "symbols": 0.05, "repeats": 0.25, "capitals": 0.05}
NAMES = list(SPREADS)
PAIRS = list(combinations_with_replacement(range(len(NAMES)), 2))
# Share of a 5-dimensional normal's covariance that its nearest three quarters show:
# P(chi2 with 7 degrees <= q) / 0.75, where q = 6.63 is the 75 % point with 5 degrees.
CONSISTENCY = 0.71


def _repeated_words(hashes: Column, run: int) -> Column:
    """Words inside runs of ``run`` words that occur at least twice."""

    def covered(grams: Column) -> Column:
        order = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def of_sorted(s: Column) -> Column:
            def twice(j: Column) -> Column:
                own = F.get(s, j)["g"]
                return F.coalesce(own == F.get(s, j - 1)["g"], F.lit(False)) | F.coalesce(own == F.get(s, j + 1)["g"], F.lit(False))

            starts = F.transform(F.filter(positions(F.size(s)), twice), lambda j: F.get(s, j)["i"])
            return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(i, i + (run - 1))))))

        return let(order, of_sorted)

    return let(
        gram_hashes(hashes, run),
        lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)),
    )


def text_counts(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``n_capitals``."""
    text = F.coalesce(text, F.lit(""))
    worded = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(SPACE_WORD))
    of_words = let(
        words(text, SPACE_WORD),
        lambda w: F.struct(
            F.size(w).alias("n"),
            F.char_length(F.array_join(w, "")).alias("chars"),
            let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: _repeated_words(h, 3)).alias("repeated"),
        ),
    )
    return let(
        F.struct(of_words.alias("w"), worded.alias("l")),
        lambda x: F.struct(
            x["w"]["n"].cast("long").alias("n_words"),
            x["w"]["chars"].cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(x["l"]) - F.size(F.array_distinct(x["l"]))).cast("long").alias("n_dup_lines"),
            x["w"]["repeated"].cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        ),
    )


def _vector() -> list[Column]:
    """The statistics on scales where ordinary texts spread evenly, in the order of ``NAMES``."""
    n, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return [
        F.log(n),
        F.log(chars / n),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_repeat_words") / n),
        F.sqrt(F.col("n_capitals") / chars),
    ]


def _distance(mean: list[Column], root: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution; ``root`` is the lower Cholesky factor."""

    def solve(i: int, solved: list[Column], value: Column) -> Column:
        rest = F.col(NAMES[i]) - mean[i]
        for j, y in enumerate(solved):
            rest = rest - root[i, j] * y
        return let(
            rest / root[i, i],
            lambda y: solve(i + 1, [*solved, y], value + y * y) if i + 1 < len(NAMES) else value + y * y,
        )

    return solve(0, [], F.lit(0.0))


def _with_root(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``r_i_j`` of each group's blended covariance ``c_i_j``."""
    weight = F.col("n") / (F.col("n") + PRIOR_ROWS)
    for i in range(len(NAMES)):
        for j in range(i + 1):
            prior = SPREADS[NAMES[i]] ** 2 if i == j else 0.0
            value = weight * F.coalesce(F.col(f"c_{j}_{i}"), F.lit(0.0)) / CONSISTENCY + (1 - weight) * prior
            if i == j:
                value = F.greatest(value, F.lit(prior / 4))
            for k in range(j):
                value = value - F.col(f"r_{i}_{k}") * F.col(f"r_{j}_{k}")
            root = F.sqrt(F.greatest(value, F.lit(SPREADS[NAMES[i]] ** 2 / 100))) if i == j else value / F.col(f"r_{j}_{j}")
            groups = groups.withColumn(f"r_{i}_{j}", root)
    return groups.select(*GROUP, "_start", *[f"m_{i}" for i in range(len(NAMES))], *[f"r_{i}_{j}" for j, i in PAIRS])


GROUP = ["_lang", "_source"]
SALTS = 32


def _joined(rows: DataFrame, groups: DataFrame, *more: str) -> DataFrame:
    """Rows with the values of their group (and of ``more`` keys). Each group stands once per salt, so that the
    rows of a large one meet it in many tasks."""
    spread = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(spread, [*GROUP, *more, "_salt"])


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance per group and start of the given rows."""
    return _with_root(
        rows.groupBy(*GROUP, "_start").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(NAMES)],
            *[F.covar_pop(NAMES[i], NAMES[j]).alias(f"c_{i}_{j}") for i, j in PAIRS],
        )
    )


def _starts(rows: DataFrame) -> DataFrame:
    """Lower quartiles, medians and upper quartiles as centres, each with variances from
    quartile ranges (1.35 standard deviations wide)."""
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, c in enumerate(NAMES)]
    found = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), *quartiles)
    found = found.withColumn("_start", F.explode(F.array(*map(F.lit, range(3)))))
    wide = {f"m_{i}": F.col(f"q_{i}")[F.col("_start")] for i in range(len(NAMES))}
    wide |= {
        f"c_{i}_{j}": F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.35, F.lit(2)) if i == j else F.lit(0.0)
        for i, j in PAIRS
    }
    return _with_root(found.withColumns(wide))


def _measured(rows: DataFrame, groups: DataFrame) -> DataFrame:
    mean = [F.col(f"m_{i}") for i in range(len(NAMES))]
    root = {(i, j): F.col(f"r_{i}_{j}") for j, i in PAIRS}
    return _joined(rows, groups).withColumn("_distance", _distance(mean, root)).select(*rows.columns, "_start", "_distance")


def _smallest(groups: DataFrame) -> DataFrame:
    """Of each group's estimates the one with the smallest determinant."""
    size = F.lit(1.0)
    for i in range(len(NAMES)):
        size = size * F.col(f"r_{i}_{i}")
    values = [c for c in groups.columns if c not in GROUP]
    return groups.groupBy(*GROUP).agg(F.min(F.struct(size.alias("_size"), *values)).alias("_best")).select(
        *GROUP, *[f"_best.{c}" for c in values])


def robust_centres(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant centre and spread per group by concentration steps."""
    groups = _starts(rows).checkpoint()
    for _ in range(STEPS):
        measured = _measured(rows, groups)
        radius = measured.groupBy(*GROUP, "_start").agg(F.percentile_approx("_distance", KEPT_SHARE, 1000).alias("_radius"))
        groups = _estimate(_joined(measured, radius, "_start").where("_distance <= _radius")).checkpoint()
    return _smallest(groups)


def judge_quality(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, max_distance: float = 30.0
) -> DataFrame:
    """``docs`` without ``text``, with the counts of ``text_counts``, ``base_failed``,
    ``distance`` (squared, null for texts that fail the base rules) and ``kept``."""
    shared_dir(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("text", "lang", "source")]
    counted = packed(docs, "_whole").select(
        F.struct(*[F.col("_whole")[c].alias(c) for c in others]).alias("_row"),
        group_key(F.col("_whole.lang")).alias("_lang"),
        group_key(F.col("_whole.source")).alias("_source"),
        text_counts(F.col("_whole.text")).alias("_counts"),
    )
    rows = counted.select("_row", *GROUP, "_counts.*")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64("_row", "word_chars"), F.lit(SALTS)).cast("int"))
    rows = rows.withColumn("base_failed", failed).withColumns(dict(zip(NAMES, _vector(), strict=True))).checkpoint()
    judged = rows.where(~F.col("base_failed"))
    measured = _measured(judged, robust_centres(judged)).unionByName(
        rows.where("base_failed").withColumns({"_start": F.lit(None).cast("int"), "_distance": F.lit(None).cast("double")})
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return unpacked(
        measured,
        {c: F.col(c) for c in counts}
        | {"distance": F.col("_distance"), "kept": F.coalesce(F.col("_distance") <= max_distance, F.lit(False))},
    )
