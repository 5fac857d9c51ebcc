from pyspark.sql import functions as F

from textbook import ROLES, accepts, textbook_log, token_game, variant_frame
from tracemill.operators import alpha, conformance, graphs


def test_textbook_dfg(spark):
    dfg = graphs.directly_follows(textbook_log(spark), ROLES)
    got = {(r.src + r.dst): r.n_transitions for r in dfg.collect()}
    assert got == {"ab": 3, "bc": 3, "cd": 3, "ac": 2, "cb": 2, "bd": 2, "ae": 1, "ed": 1}


def test_textbook_alpha_places(spark):
    places, transitions, arcs = alpha.alpha_net(textbook_log(spark), ROLES)
    names = {r.place for r in places.collect()} - {"source", "sink"}
    assert names == {"({a},{b,e})", "({a},{c,e})", "({b,e},{d})", "({c,e},{d})"}
    a = {(r.place, r.transition, r.direction) for r in arcs.collect()}
    assert ("source", "a", "consume") in a and ("sink", "d", "produce") in a
    assert ("({a},{b,e})", "a", "produce") in a and ("({a},{b,e})", "e", "consume") in a
    assert {r.label for r in transitions.collect()} == set("abcde")


def test_textbook_replay_and_alignment(spark):
    places, transitions, arcs = alpha.alpha_net(textbook_log(spark), ROLES)
    traces = ["abcd", "aed", "abd", "abbcd"]
    v = variant_frame(spark, traces)
    rep = {"".join(r.variant): r for r in conformance.replay_relational(v, transitions, arcs).collect()}
    assert (rep["abcd"].produced, rep["abcd"].consumed, rep["abcd"].missing, rep["abcd"].remaining) == (6, 6, 0, 0)
    assert (rep["aed"].produced, rep["aed"].consumed, rep["aed"].missing, rep["aed"].remaining) == (6, 6, 0, 0)
    assert (rep["abd"].produced, rep["abd"].consumed, rep["abd"].missing, rep["abd"].remaining) == (5, 5, 1, 1)
    assert abs(rep["abd"].fitness - 0.8) < 1e-12
    assert (rep["abbcd"].produced, rep["abbcd"].consumed, rep["abbcd"].missing, rep["abbcd"].remaining) == (7, 7, 1, 1)
    assert abs(rep["abbcd"].fitness - 6 / 7) < 1e-12


def test_textbook_inductive_tree_and_fit(spark):
    from tracemill.operators import inductive

    v = spark.createDataFrame([(list("abcd"), 3), (list("acbd"), 2), (list("aed"), 1)], "variant array<string>, n_cases long")
    tree = inductive.discover_tree(v).collect()
    rows = {r.node: (r.parent, r.position, r.operator, r.label) for r in tree}

    def show(node):
        op = rows[node][2]
        if op == "activity":
            return rows[node][3]
        kids = sorted((p, n) for n, (par, p, _, _) in rows.items() if par == node)
        return f"{op}(" + ",".join(show(n) for _, n in kids) + ")"

    assert show("r") == "seq(a,xor(and(b,c),e),d)"
    assert all(accepts(tree, t) for t in ("abcd", "acbd", "aed")) and not accepts(tree, "abd")


def test_replay_equals_the_token_game_on_data(spark):
    import support
    from tracemill.plans import models

    base = support.data_dir("sf0.001")
    _, transitions, arcs = models.alpha_model(spark, base)
    rows = [(r.place, r.transition, r.direction) for r in arcs.collect()]
    replayed = conformance.replay_relational(models.case_variants(spark, base).select("variant"), transitions, arcs).collect()
    assert replayed
    for r in replayed:
        made, used, missing, remaining = token_game(rows, r.variant)
        assert (r.produced, r.consumed, r.missing, r.remaining, r.skipped) == (made, used, missing, remaining, 0)
        assert abs(r.fitness - (1 - missing / used) / 2 - (1 - remaining / made) / 2) < 1e-12


def test_replay_leaves_the_traces_where_they_are(spark):
    moves = [("source", "a", "consume"), ("m", "a", "produce"), ("m", "b", "consume"), ("sink", "b", "produce")]
    arcs = spark.createDataFrame(moves, "place string, transition string, direction string")
    transitions = spark.createDataFrame([("a", "a"), ("b", "b")], "transition string, label string")
    v = variant_frame(spark, ["ab", "aab", "abb", "ba"]).repartition(5)
    replayed = conformance.replay_relational(v, transitions, arcs).select("variant", F.spark_partition_id().alias("part"))
    assert sorted(replayed.collect()) == sorted(v.select("variant", F.spark_partition_id().alias("part")).collect())
    assert len({r.part for r in replayed.collect()}) > 1
