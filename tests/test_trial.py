"""Experiment reports against their reference SQL, on the regular and the odd tables."""

import pytest

from ledgerlens.plans import trial
from ledgerlens.plans import trial_sql as sql
from tests.compare import check_against_sql
from tests.conftest import duck_for

CASES = [
    (trial.app_funnel, sql.FUNNEL, 1),
    (trial.funnel_by_arm, sql.FUNNEL_BY_ARM, 2),
    (trial.acquisition_trend, sql.ACQUISITION_TREND, 1),
    (trial.arpu, sql.ARPU, None),
    (trial.payload_presence, sql.PAYLOAD_PRESENCE, 1),
    (trial.second_deposit_by_risk, sql.SECOND_DEPOSIT_BY_RISK, 1),
    (trial.deposit_histogram, sql.DEPOSIT_HISTOGRAM, 1),
    (trial.arm_contamination, sql.ARM_CONTAMINATION, 1),
    (trial.arm_balance, sql.ARM_BALANCE, None),
    (trial.arm_enrollment, sql.ARM_ENROLLMENT, 2),
    (trial.compare_arpu, sql.COMPARE_ARPU, None),
    (trial.compare_conversion, sql.COMPARE_CONVERSION, None),
    (trial.compare_repeat_conversion, sql.COMPARE_REPEAT_CONVERSION, None),
    (trial.compare_arppu, sql.COMPARE_ARPPU, None),
    (trial.compare_deposit_size, sql.COMPARE_DEPOSIT_SIZE, None),
    (trial.stratified_conversion, sql.STRATIFIED_CONVERSION, 1),
    (trial.cumulative_arpu, sql.CUMULATIVE_ARPU, 2),
    (trial.cumulative_p_value, sql.CUMULATIVE_P_VALUE, 1),
]


@pytest.mark.parametrize("report,reference,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, report, reference, keys):
    check_against_sql(report(spark, data_dir), duck_for(data_dir), reference, rel=1e-7, abs_=1e-7,
                      key_count=keys)
