"""Plan shape guards: the properties that keep the jobs cheap at scale."""

import contextlib
import io
import re

from deskpulse.plans import classification_reports as cls
from deskpulse.plans import sla_reports as sla


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ticket_dedup_does_not_read_descriptions(spark, small_dir):
    plan = _plan(sla.working_hours(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas and all("description" not in s for s in schemas)


def test_year_summary_is_one_rollup_over_one_ticket_pass(spark, small_dir):
    plan = _plan(sla.year_summary_rollup(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Expand", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Union", plan, re.M)) == 0


def test_classification_shuffles_only_for_deduplication(spark, small_dir):
    plan = _plan(cls.classification_input_dedup(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
