"""Stages that keep the events of a stay together, and jobs that match traces by a short key."""

import support
from tracemill.plans import cohorts, common, models, process_maps, profiling


def plan_of(capsys, df):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_jobs_follow_stays_without_a_shuffle(spark, capsys):
    base = support.data_dir()
    assert "Exchange" not in plan_of(capsys, profiling.traces(spark, base))
    assert "hashpartitioning(stay_id" not in plan_of(capsys, process_maps.directly_follows_by_zone(spark, base))
    joined = cohorts._build_crowding_log(spark, base)
    assert "hashpartitioning(stay_id" not in plan_of(capsys, joined.hint("merge"))


def test_buckets_grow_in_number_with_the_tables(spark, monkeypatch):
    base = support.data_dir()
    assert common.stay_buckets(spark, base) == ("stay_id", 8)
    monkeypatch.setattr(common, "BUCKET_BYTES", 1000)
    assert common.stay_buckets(spark, base)[1] > 100


def test_cases_meet_their_replay_by_a_short_key(spark, capsys):
    plan = plan_of(capsys, models.alpha_token_replay(spark, support.data_dir()))
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and all("[variant#" not in line for line in joins)
