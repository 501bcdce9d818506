"""Linking station names, against a plain version over the given tables."""

from collections import defaultdict

import pytest

from tramair.operators.station_names import link_names, plain_form
from tramair.plans import network
from tramair.sources.tables import read_table


def test_links_pass_on_and_empty_forms_do_not_link(spark):
    names = ["grand-pont", "Grand Pont", "GARE LOME", "Gare Lomé", "---", "***", "Seul"]
    table = spark.createDataFrame([(n, n in ("Grand Pont", "Gare Lomé")) for n in names], "name string, in_network boolean")
    rules = spark.createDataFrame([(1, "Grand Pont", "Gare Lomé")], "rule_order int, pattern string, canonical_name string")
    got = {r.name: r.station for r in link_names(table, rules, "in_network").collect()}
    assert got == {**dict.fromkeys(names[:4], "Gare Lomé"), "---": "---", "***": "***", "Seul": "Seul"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_names_match_a_plain_version(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    sources = [
        {s for r in read_table(spark, tables, "route_segments").collect() for s in r.stops or ()},
        {r.nom_de_la_station for r in read_table(spark, tables, "station_catalog").collect()},
        {r.station_name for r in read_table(spark, tables, "monitor_files").collect()}]
    sources = [{n.strip(" ") for n in s if n and n.strip(" ")} for s in sources]
    rules = sorted((r.rule_order, r.pattern, r.canonical_name) for r in read_table(spark, tables, "name_rules").collect())
    names = set().union(*sources)
    forms = {n: {plain_form(n), plain_form(next((c for _, p, c in rules if p in n), n))} - {""} for n in names}
    groups, sharing = {n: {n} for n in names}, defaultdict(set)
    for n, own in forms.items():
        for form in own:
            sharing[form].add(n)
    for linked in sharing.values():
        whole = set().union(*(groups[n] for n in linked))
        for n in whole:
            groups[n] = whole
    want = {n: (min(g & sources[0] or g), *(n in s for s in sources)) for n, g in groups.items()}
    assert {r.name: tuple(r)[1:] for r in network.link_station_names(spark, tables).collect()} == want
