"""The city map reads the rows that make up the ledgers, without writing ledgers for it."""

from realtyflow.plans import ledgers, market
from realtyflow.schema import KEY, LEDGERS
from realtyflow.sources.tables import Workspace


def test_city_map_needs_no_written_ledger(spark, tables):
    # Made-up exports for the test: the later row of a key counts, whole.
    tables.exports("listing_exports", [{"export_file": "listings_202601.csv", "line_no": line, KEY: key, "City": city}
                                       for line, key, city in ((2, "a", "Old"), (3, " a ", "NEW"), (4, "b", "New"), (5, "c", "Gone"), (6, "c", None))])
    tables.exports("sold_exports", [{"export_file": "sold_202601.csv", "line_no": 2, KEY: "a", "City": "New"}], "sold")
    ws = Workspace(spark, tables.dir)
    names = lambda: {tuple(r) for r in market.city_name_map(spark, tables.dir).collect()}
    assert names() == {("NEW", "New", 1), ("New", "New", 2)}
    for spec in LEDGERS.values():
        assert ws.output(ledgers._ledger_name(spec, None), tables=(spec.export_table,)).read() is None
        from_exports = sorted(tuple(r) for r in ledgers.ledger_columns(ws, spec, [KEY, "City"]).collect())
        ledgers.ledger(ws, spec)
        assert sorted(tuple(r) for r in ledgers.ledger_columns(ws, spec, [KEY, "City"]).collect()) == from_exports
