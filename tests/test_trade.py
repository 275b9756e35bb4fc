"""Star-schema dashboards against their reference SQL."""

import pytest

from quarry.plans import trade as T
from tests.conftest import assert_same_rows, duck

CASES = [
    (T.supply_geo_distribution_job, T.SUPPLY_GEO_DISTRIBUTION_SQL),
    (T.monthly_sales_margin_job, T.MONTHLY_SALES_MARGIN_SQL),
    (T.product_performance_job, T.PRODUCT_PERFORMANCE_SQL),
    (T.customer_segments_job, T.CUSTOMER_SEGMENTS_SQL),
    (T.trade_star_report_job, T.TRADE_STAR_REPORT_SQL),
    (T.purchase_funnel_job, T.PURCHASE_FUNNEL_SQL),
    (T.lineitem_multisets_job, T.LINEITEM_MULTISETS_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, job, sql):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, base), duck(base), sql, digits=8)
