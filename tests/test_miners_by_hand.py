"""Models of small logs worked out by hand."""

from textbook import ROLES, accepts, textbook_log, variant_frame
from tracemill.operators import alpha, heuristics, inductive


def test_alpha_places_of_twenty_activities(spark):
    """After a comes one of nine, then b, then one of nine others or c, then d."""
    first, second = "efghijklm", "nopqrstuv"
    log = textbook_log(spark, [f"a{x}b{y}" for x, y in zip(first, second)])
    places, _, _ = alpha.alpha_net(log, ROLES)
    assert {r.place for r in places.collect()} == {
        "source", "sink", f"({{a}},{{{','.join(first)}}})", f"({{{','.join(first)}}},{{b}})", f"({{b}},{{{','.join(second)}}})",
    }


def test_alpha_leaves_out_what_follows_itself(spark):
    places, _, _ = alpha.alpha_net(textbook_log(spark, ["abbc", "ac"]), ROLES)
    assert {r.place for r in places.collect()} == {"source", "sink", "({a},{c})"}


def test_heuristics_net_of_two_activities_in_any_order(spark):
    """a opens b and c together, d closes them: abcd three times and acbd twice.

    Dependencies: ab and cd 3/4, ac and bd 2/3, and bc (3 - 2) / (3 + 2 + 1), which is not kept. b and c follow
    each other 5 times and a 5 times; 5/6 passes the limit of 0.65 for a place of their own.
    """
    _, transitions, arcs = heuristics.heuristics_net(textbook_log(spark, ["abcd"] * 3 + ["acbd"] * 2), ROLES)
    silent = {r.transition for r in transitions.where("label is null").collect()}
    assert silent == {f"tau({x})" for x in ("a->b", "a->c", "b->d", "c->d", "start->a", "d->end")}
    arcs = {(r.place, r.transition, r.direction) for r in arcs.collect()}
    out_a = {p for p, t, d in arcs if (t, d) == ("a", "produce")}
    into_d = {p for p, t, d in arcs if (t, d) == ("d", "consume")}
    assert len(out_a) == len(into_d) == 2
    assert {t for p, t, d in arcs if p in out_a and d == "consume"} == {"tau(a->b)", "tau(a->c)"}
    assert {t for p, t, d in arcs if p in into_d and d == "produce"} == {"tau(b->d)", "tau(c->d)"}


def test_inductive_tree_of_a_loop_and_of_deep_nesting(spark):
    tree = inductive.discover_tree(variant_frame(spark, ["ab", "abcab", "abcabcab"]).selectExpr("variant", "1L as n_cases")).collect()
    assert {r.node: r.operator for r in tree} == {
        "r": "loop", "r.0": "seq", "r.0.0": "activity", "r.0.1": "activity", "r.1": "activity",
    }
    assert accepts(tree, "abcabcabcab") and not accepts(tree, "abc")
