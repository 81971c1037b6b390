"""Comparison of two runs and of two rule sheets, and shares that outlast a limit, on made-up tickets."""

import math
import random

from deskpulse.operators.changes import classify_twice, moved_categories, ticket_changes
from deskpulse.operators.survival import outlast_shares
from deskpulse.plans.pipeline import TicketPipeline
from deskpulse.plans.sla_reports import run_as_of

RUN = "data_year int, incident_id string, ticket_status string, severity string"


def test_changes_between_runs(spark):
    before = [(2025, "same", "Open", "S1"), (2025, "closed", "Open", "S1"), (2025, "gone", "Open", ""), (2024, None, "Open", "S1"),
              (2025, None, "Open", "S2"), (None, "x", "Open", "")]
    now = [(2025, "same", "Open", "S1"), (2025, "closed", "Closed", "S1"), (2025, "new", "Open", ""), (2024, None, "Open", "S1"),
           (2025, None, "Open", "S3"), (None, "x", "Open", "")]
    old, new = spark.createDataFrame(before, RUN), spark.createDataFrame(now, RUN)
    assert {tuple(r) for r in ticket_changes(old, new).collect()} == {
        (2025, "closed", "Open", "S1", "Closed", "S1"), (2025, "gone", "Open", "", None, None),
        (2025, "new", None, None, "Open", ""), (2025, None, "Open", "S2", "Open", "S3")}
    assert ticket_changes(new, new).count() == 0


def test_a_repeated_run_finds_the_enriched_tickets(spark, small_dir):
    p = TicketPipeline(spark, small_dir)
    again = run_as_of(p.extract, p.holidays, p.as_of)
    assert ticket_changes(p.tickets, again).count() == 0 and again.count() == p.tickets.count()


def _by_hand(rows, limit):
    """The estimate by a walk over the times at which tickets were solved."""
    share = 1.0
    for t in sorted({h for h, solved in rows if solved and h <= limit}):
        share *= 1 - sum(s for h, s in rows if h == t) / sum(h >= t for h, _ in rows)
    return share


def test_survival_equals_a_walk_over_all_times(spark):
    rng = random.Random(5)
    groups = {c: [(rng.choice([0.0, 5.999, 6.0, 6.0001, rng.uniform(0, 300), rng.uniform(5, 5.02)]), rng.random() < odds)
                  for _ in range(n)] for c, n, odds in (("a", 200, 0.7), ("b", 40, 1.0), (None, 30, 0.5), ("open", 3, 0.0))}
    rows = [(c, h, s) for c, g in groups.items() for h, s in g] + [("a", None, True), ("no hours", None, False)]
    got = outlast_shares(spark.createDataFrame(rows, "category string, working_hours double, solved boolean")).collect()
    assert len(got) == 4 * len(groups)
    for r in got:
        group = groups[r.category]
        assert (r.tickets, r.running) == (len(group), sum(not s for _, s in group))
        assert math.isclose(r.outlast_share, _by_hand(group, r.sla_limit_hours), abs_tol=1e-9)
        if r.category == "b":
            assert math.isclose(r.outlast_share, sum(h > r.sla_limit_hours for h, _ in group) / len(group), abs_tol=1e-9)


def test_rule_sheets_are_compared_row_by_row(spark, small_dir):
    p = TicketPipeline(spark, small_dir)
    rows = p.classification_rows.persist()
    same = moved_categories(classify_twice(rows, p.rule_set, p.rule_set)).collect()
    assert all(r.category_1 == r.category_2 and r.weaker == 0 for r in same)
    coverage = {r.category: r["count"] for r in p.classified.groupBy("category").count().collect()}
    assert {r.category_1: r.ticket_rows for r in same} == coverage
    dropped = p.rule_set.rules[0].category
    fewer = type(p.rule_set)(rules=[r for r in p.rule_set.rules if r.category != dropped], fallback=p.rule_set.fallback,
                             priority=p.rule_set.priority, lexicon=p.rule_set.lexicon)
    moved = moved_categories(classify_twice(rows, p.rule_set, fewer)).collect()
    assert {r.category_1 for r in moved if r.category_1 != r.category_2} <= {dropped}
    assert sum(r.ticket_rows for r in moved) == sum(coverage.values())
    rows.unpersist()
