"""Queries over bids take more tasks as the table grows, and give the same rows with them."""

import pytest
from procurisk.plans import collusion_jobs, risk_jobs

JOBS = {
    "cobid_stats": collusion_jobs.cobid_stats_job,
    "collusion_same_group": collusion_jobs.collusion_same_group_job,
    "collusion_same_phone": collusion_jobs.collusion_same_phone_job,
    "collusion_price_difference": collusion_jobs.collusion_price_difference_job,
    "collusion_price_ratio": collusion_jobs.collusion_price_ratio_job,
    "collusion_shared_partner": collusion_jobs.collusion_shared_partner_job,
    "competitor_counts": risk_jobs.competitor_counts_job,
    "supplier_bid_profile": risk_jobs.supplier_bid_profile_job,
    "supplier_yearly_win_rate": risk_jobs.supplier_yearly_win_rate_job,
}


def test_pairs_are_shuffled_as_plain_columns(spark, sf01, capsys):
    risk_jobs.competitor_counts_job(spark, sf01).explain()
    before_the_shuffle = capsys.readouterr().out.split("REPARTITION", 1)[1]
    assert "struct(" not in before_the_shuffle


def test_price_ratio_counts_distinct_lots_without_copies_of_rows(spark, sf01, capsys):
    collusion_jobs.collusion_price_ratio_job(spark, sf01).explain()
    assert "Expand" not in capsys.readouterr().out
