"""Org-chart traversal on hand-built charts: several roots, an orphan chain, a detached
cycle, an id held twice whose copy reports to its own report, and a 130-level line."""

from helpers import write_tables
from ledgerlake.plans import staff

DDL = "employee_id bigint, manager_id bigint, employee_name string, employee_details string"


def chart(spark, folder):
    rows = [
        (1, None, "root one", '{"department": "Sales", "salary": 100}'),
        (2, 1, "two", '{"department": "Sales", "salary": 50.5}'),
        (3, 1, "three", '{"Department": "IT", "salary": "70"}'),
        (4, 2, "four", '{"department": null, "salary": true}'),
        (5, 4, "five", '{"department": "IT", "salary": -2.5}'),
        (2, 5, "two again", None),            # id 2 also reports to its own report 5
        (10, None, "root ten", '{"department": "Ops"'),
        (11, 10, None, ""),
        (20, 99, "orphan", None),              # manager 99 does not exist
        (21, 20, "below orphan", None),
        (30, 32, "cycle a", None),
        (31, 30, "cycle b", None),
        (32, 31, "cycle c", None),
        (33, 32, "hangs off cycle", None),
    ]
    rows += [(1000 + i, (999 + i) if i else 10, f"line {i}", None) for i in range(130)]
    return write_tables(spark, folder, {"staff": (rows, DDL)})


def test_reachable_rows_depths_and_unreachable_reasons(spark, scratch):
    tables = chart(spark, scratch)
    reached = {(r.employee_id, r.manager_id) for r in staff.employee_hierarchy(spark, tables).collect()}
    assert (2, 1) in reached and (2, 5) in reached and (1129, 1128) in reached
    assert not any(e in (20, 21, 30, 31, 32, 33) for e, _ in reached)
    assert len(reached) == 8 + 130
    depth = {r.employee_id: (r.depth, r.root_id) for r in staff.employee_hierarchy_depth(spark, tables).collect()}
    assert depth[1] == (0, 1) and depth[5] == (3, 1) and depth[2] == (1, 1)
    assert depth[1129] == (130, 10)
    lost = {r.employee_id: r.reason for r in staff.unreachable_employees(spark, tables).collect()}
    assert lost == {20: "orphan", 21: "orphan", 30: "cycle", 31: "cycle", 32: "cycle", 33: "cycle"}


def test_headcount_counts_distinct_ids_through_repeated_ids(spark, scratch):
    tables = chart(spark, scratch)
    got = {r.employee_id: (r.direct_reports, r.headcount) for r in staff.subtree_headcount(spark, tables).collect()}
    assert got[1] == (2, 4)      # 2, 3, 4, 5
    assert got[2] == (1, 2)      # 4, 5
    assert got[4] == (1, 2)      # 5 and, through 5, 2
    assert got[5] == (1, 2)      # 2 and, through 2, 4
    assert got[3] == (0, 0)
    assert got[10] == (2, 131)
    assert got[1000] == (1, 129)


def test_detail_fields_and_department_rollup(spark, scratch):
    tables = chart(spark, scratch)
    fields = {r.employee_name: (r.department, r.salary, r.valid_json) for r in staff.employee_details_fields(spark, tables).collect() if r.employee_name}
    assert fields["root one"] == ("Sales", 100, True)
    assert fields["two"] == ("Sales", 51, True)
    assert fields["three"] == (None, 70, True)
    assert fields["four"] == (None, None, True)
    assert fields["five"] == ("IT", -3, True)
    assert fields["root ten"] == (None, None, False)
    assert fields["two again"] == (None, None, None)
    rollup = {r.department: (r.employee_names, r.employee_count, r.salary_total) for r in staff.department_rollup(spark, tables).collect()}
    assert rollup["Sales"] == ("root one, two", 2, 151)
    assert rollup["IT"] == ("five", 1, -3)


def test_rows_with_a_missing_second_manager_stay_reachable(spark, scratch):
    links = [(1, None), (2, 1), (2, 901), (3, 2), (3, 902), (4, 3), (4, 903)]
    rows = [(e, m, f"e{e}", None) for e, m in links]
    tables = write_tables(spark, scratch, {"staff": (rows, DDL)})
    reached = {(r.employee_id, r.manager_id) for r in staff.employee_hierarchy(spark, tables).collect()}
    assert {(1, None), (2, 1), (3, 2), (4, 3)} <= reached
    depth = {r.employee_id: r.depth for r in staff.employee_hierarchy_depth(spark, tables).collect()}
    assert depth == {1: 0, 2: 1, 3: 2, 4: 3}
    lost = {(r.employee_id, r.manager_id) for r in staff.unreachable_employees(spark, tables).collect()}
    assert lost == {(2, 901), (3, 902), (4, 903)}
    below = {r.employee_id: r.headcount for r in staff.subtree_headcount(spark, tables).collect()}
    assert (below[1], below[2], below[3]) == (3, 2, 1)
