"""App unit-economics reports against their reference SQL, on the regular and the odd tables."""

import pytest

from ledgerlens.plans import app
from ledgerlens.plans import app_sql as sql
from tests.compare import check_against_sql
from tests.conftest import duck_for

CASES = [
    (app.user_profiles, sql.USER_PROFILES, 1),
    (app.visit_lifetimes, sql.VISIT_LIFETIMES, None),
    (app.active_users, sql.ACTIVE_USERS, 2),
    (app.stickiness, sql.STICKINESS, 1),
    (app.new_users, sql.NEW_USERS, 2),
    (app.cohort_cac, sql.COHORT_CAC, 1),
    (app.monthly_ltv_roi, sql.MONTHLY_LTV_ROI, 1),
    (app.weekly_channel_ltv_roi, sql.WEEKLY_CHANNEL_LTV_ROI, 2),
    (app.monthly_unit_economics, sql.MONTHLY_UNIT_ECONOMICS, 2),
    (app.bracket_retention, sql.BRACKET_RETENTION, 2),
    (app.cohort_conversion, sql.COHORT_CONVERSION, 2),
    (app.spend_trend, sql.SPEND_TREND, 2),
    (app.payback_curve, sql.PAYBACK_CURVE, 3),
    (app.roi_matrix, sql.ROI_MATRIX, 1),
    (app.payback_period, sql.PAYBACK_PERIOD, 2),
    (app.monthly_retention, sql.MONTHLY_RETENTION, 2),
    (app.monetization_by_month, sql.MONETIZATION_BY_MONTH, 1),
    (app.segment_breakdown, sql.SEGMENT_BREAKDOWN, 2),
    (app.channel_payers, sql.CHANNEL_PAYERS, 1),
    (app.source_checks, sql.SOURCE_CHECKS, 1),
]


@pytest.mark.parametrize("report,reference,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, report, reference, keys):
    check_against_sql(report(spark, data_dir), duck_for(data_dir), reference, rel=1e-9, abs_=1e-6,
                      key_count=keys)
