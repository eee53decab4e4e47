"""Properties checked against plain Python folds on generated rows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from emporia.plans import dimensions
from emporia.sources.changes import parse_changes
from emporia.sources.rules import DIM_RULE_FIELDS, parse_rule_changes
from tests.conftest import change, feed

events = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(-50, 50)), min_size=1, max_size=40)


ops = st.lists(st.tuples(st.sampled_from(["insert", "update", "delete"]), st.integers(1, 3),
                         st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 9))),
               min_size=1, max_size=25)


@settings(max_examples=6, deadline=None)
@given(ops, st.integers(1, 4), st.randoms())
def test_dimension_partials_merge_for_any_split(spark, changes, parts, rnd):
    rule = {"source_table": "t", "sink_table": "dim_t", "sink_family": "info", "sink_columns": "id,a,b",
            "sink_row_key": "id"}
    rules = parse_rule_changes(feed(spark, [(1, {"before": None, "after": rule, "op": "r", "ts_ms": 0})]),
                               DIM_RULE_FIELDS)
    recs = [(100 + i, change("t", typ, 10 + i, {"id": key, col: val}))
            for i, (typ, key, col, val) in enumerate(changes)]
    whole = {(r.row_key): r.cells for r in
             dimensions.dimension_rows(parse_changes(feed(spark, recs)), rules).collect()}
    order = list(recs)
    random.Random(rnd.random()).shuffle(order)
    cells, deletes = None, None
    for i in range(parts):
        chunk = order[i::parts]
        if not chunk:
            continue
        routed = dimensions.route_dimension_changes(
            dimensions.dimension_candidates(parse_changes(feed(spark, chunk))), rules)
        c, d = dimensions.cell_partials(routed)
        cells = c if cells is None else cells.unionByName(c)
        deletes = d if deletes is None else deletes.unionByName(d)
    # Applying the first chunk twice must not change anything.
    cells, deletes = dimensions.merge_partials(cells.unionByName(cells), deletes.unionByName(deletes))
    view = dimensions.dimension_view(cells, deletes, dimensions.table_resets(rules))
    assert {r.row_key: r.cells for r in view.collect()} == whole
