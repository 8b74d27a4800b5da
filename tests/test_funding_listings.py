"""Funding and listing reports against their reference SQL, on the regular and the odd tables."""

import pytest

from ledgerlens.plans import funding, listings
from ledgerlens.plans import funding_sql as fsql
from ledgerlens.plans import listings_sql as lsql
from tests.compare import check_against_sql
from tests.conftest import duck_for

CASES = [
    (funding.companies, fsql.COMPANIES, None),
    (funding.rounds, fsql.ROUNDS, None),
    (funding.funded_or_acquired, fsql.FUNDED_OR_ACQUIRED, None),
    (funding.by_year, fsql.BY_YEAR, 1),
    (funding.by_month, fsql.BY_MONTH, 1),
    (funding.raised_describe, fsql.RAISED_DESCRIBE, 1),
    (funding.raised_trim, fsql.RAISED_TRIM, None),
    (funding.round_count_distribution, fsql.ROUND_COUNT_DISTRIBUTION, 1),
    (funding.rounds_by_status, fsql.ROUNDS_BY_STATUS, 1),
    (funding.category_counts, fsql.CATEGORY_COUNTS, 1),
    (funding.token_price_acquisitions, fsql.TOKEN_PRICE_ACQUISITIONS, 1),
    (funding.price_fences, fsql.PRICE_FENCES, None),
    (funding.price_by_category, fsql.PRICE_BY_CATEGORY, 1),
    (funding.acquisition_price_box, fsql.ACQUISITION_PRICE_BOX, None),
    (funding.acquisition_key_check, fsql.ACQUISITION_KEY_CHECK, 1),
    (funding.total_histogram, fsql.TOTAL_HISTOGRAM, 1),
    (funding.username_matches, fsql.USERNAME_MATCHES, 2),
    (listings.outlier_filter, lsql.OUTLIER_FILTER, 1),
    (listings.time_on_market, lsql.TIME_ON_MARKET, 2),
    (listings.seasonality, lsql.SEASONALITY, 1),
    (listings.locality_ranking, lsql.LOCALITY_RANKING, 1),
]


@pytest.mark.parametrize("report,reference,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, report, reference, keys):
    check_against_sql(report(spark, data_dir), duck_for(data_dir), reference, rel=1e-9, abs_=1e-6,
                      key_count=keys)
