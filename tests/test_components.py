from chargewatch.operators import components


def test_long_chain_in_few_rounds(spark, monkeypatch):
    rounds = []
    star = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda edges: rounds.append(1) or star(edges))
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(1000)] + [("x", "y"), ("z", "z"), (None, "q")]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a string, b string")).collect()}
    assert got == {f"n{i:04d}": "n0000" for i in range(1001)} | {"x": "x", "y": "x", "z": "z"}
    assert len(rounds) <= 15
