"""Erasure, inactivity and the audit trail on hand-built rows."""


from bazaar import schemas
from bazaar.plans import erasure, privacy
from bazaar.sources import tables
from rows import ts, utc

AS_OF = ts("2026-01-01 00:00")

# Names, addresses and e-mails below are made up for the test.
CUSTOMERS = [("c1", "Ann", "a@x", "1 Road", "Town", "FR", ts("2023-01-01 00:00")),
             ("C2", "Bob", "b@x", "2 Road", "Town", "FR", ts("2023-01-01 00:00")),
             ("c3", "Cy", "c@x", "3 Road", "Town", "FR", ts("2023-01-01 00:00")),
             ("c4", "Di", "d@x", "4 Road", "Town", "FR", ts("2023-01-01 00:00"))]


def lines(spark, rows):
    return spark.createDataFrame([(0, i, 0, "o", "p", c, "1", "1", "PLACED", t, t) for i, (c, t) in enumerate(rows)],
                                 schemas.BRONZE_ORDER_LINES)


def clicks(spark, rows):
    return spark.createDataFrame([(0, i, f"e{i}", "s", u, "/", "view_page", t, t) for i, (u, t) in enumerate(rows)],
                                 schemas.BRONZE_CLICKSTREAM)


def test_inactive_customers_cutoff(spark):
    cust = spark.createDataFrame(CUSTOMERS, schemas.BRONZE_CUSTOMER)
    ol = lines(spark, [("c1", ts("2023-07-01 00:00")),          # exactly at the cutoff: active
                       ("c2 ", ts("2023-06-30 23:59")),          # just before (matches C2 ignoring case/space)
                       ("c4", None)])                             # null time ignored
    cl = clicks(spark, [("c3", ts("2025-01-01 00:00")), (None, ts("2025-01-01 00:00"))])
    out = {r["customer_id"]: utc(r["last_activity"]) for r in
           privacy.inactive_customers(cust, ol, cl, AS_OF).collect()}
    assert out == {"C2": ts("2023-06-30 23:59"), "c4": None}


def test_purge_on_request_erases_all_layers_and_audits_unknown_ids(spark, tmp_path):
    root = str(tmp_path / "wh")
    cust = spark.createDataFrame(CUSTOMERS, schemas.BRONZE_CUSTOMER)
    hist = spark.createDataFrame([
        ("c1", "Ann", "a@x", "1 Road", "Town", "FR", ts("2023-01-02 00:00"), ts("2023-02-02 00:00"), False),
        ("c1", "Ann", "a@y", "1 Road", "Town", "FR", ts("2023-02-02 00:00"), None, True),
        ("C2", "Bob", "b@x", "2 Road", "Town", "FR", ts("2023-01-02 00:00"), None, True)], schemas.SILVER_CUSTOMER)
    gold = hist.filter("is_current").select("customer_id", "name", "email", "country", "city")
    tables.write_new_table(cust, root, "bronze", "customer")
    tables.write_new_table(hist, root, "silver", "customer")
    tables.write_new_table(gold, root, "gold", "customer")
    tables.write_new_table(tables.empty_table(spark, schemas.AUDIT_PURGE), root, *tables.AUDIT)
    requests = spark.createDataFrame([(1, "C1 ", ts("2025-01-01 00:00"), "web_form"),
                                      (2, "c1", ts("2025-02-01 00:00"), "email"),
                                      (3, " c2", ts("2025-02-01 00:00"), "email"),     # leading space: no match
                                      (4, "zz", ts("2025-02-01 00:00"), "email"),      # unknown: still audited
                                      (5, "c3", ts("2026-02-01 00:00"), "email"),      # after as_of: ignored
                                      (6, None, ts("2025-02-01 00:00"), "email")], schemas.ERASURE_REQUESTS)
    audited = erasure.purge_on_request(spark, root, requests, AS_OF)
    assert sorted(r["customer_id"] for r in audited.collect()) == [" c2", "C1 ", "zz"]
    assert {r["action_type"] for r in audited.collect()} == {"DROIT_OUBLI"}

    b = {r["customer_id"]: r for r in tables.read_table(spark, root, "bronze", "customer").collect()}
    assert b["c1"]["name"] is None and b["c1"]["email"] is None and b["C2"]["name"] == "Bob"
    s = tables.read_table(spark, root, "silver", "customer").collect()
    assert len(s) == 3 and all(r["email"] is None for r in s if r["customer_id"] == "c1")
    g = {r["customer_id"]: r for r in tables.read_table(spark, root, "gold", "customer").collect()}
    assert g["c1"]["city"] is None and g["C2"]["city"] == "Town"

    # running it again audits again and leaves the data erased
    erasure.purge_on_request(spark, root, requests, AS_OF)
    assert tables.read_table(spark, root, *tables.AUDIT).count() == 6


def test_replay_ignores_restore_point_and_other_actions(spark):
    audit = spark.createDataFrame([
        ("c1", ts("2025-01-01 00:00"), "DROIT_OUBLI"),              # exactly at the restore date
        ("c2", ts("2025-01-01 00:01"), "PURGE_INACTIVE_CUSTOMER"),
        ("C2 ", ts("2025-03-01 00:00"), "DROIT_OUBLI"),
        ("c3", ts("2025-03-01 00:00"), "OTHER")], schemas.PURGE_AUDIT)
    out = {r["customer_id"]: (r["audit_rows"], utc(r["last_action_date"])) for r in
           privacy.replay_ids(audit, ts("2025-01-01 00:00")).collect()}
    assert out == {"C2 ": (2, ts("2025-03-01 00:00"))}


def test_anonymize_keeps_rows_and_other_columns(spark):
    hist = spark.createDataFrame([
        ("c1", "Ann", "a@x", "1 Road", "Town", "FR", ts("2023-01-02 00:00"), None, True),
        ("c2", "Bob", "b@x", "2 Road", "Town", "FR", ts("2023-01-02 00:00"), None, True)], schemas.SILVER_CUSTOMER)
    ids = spark.createDataFrame([("C1",), ("c1 ",), (None,)], "customer_id string")
    out = {r["customer_id"]: r for r in privacy.anonymize(hist, privacy.id_keys(ids)).collect()}
    assert len(out) == 2 and out["c1"]["country"] is None and out["c1"]["is_current"] is True
    assert out["c2"]["name"] == "Bob"


def test_coverage_and_repeat_requests(spark):
    cust = spark.createDataFrame(CUSTOMERS, schemas.BRONZE_CUSTOMER)
    hist = spark.createDataFrame([
        ("c1", "Ann", "a@x", "1 Road", "Town", "FR", ts("2023-01-02 00:00"), ts("2023-02-02 00:00"), False),
        ("c1", "Ann", "a@y", "1 Road", "Town", "FR", ts("2023-02-02 00:00"), None, True)], schemas.SILVER_CUSTOMER)
    req = spark.createDataFrame([(1, "c1", ts("2025-01-02 00:00"), "web_form"),
                                 (2, "C1", ts("2025-01-01 00:00"), "email"),
                                 (3, None, ts("2025-01-01 00:00"), "email"),
                                 (4, "zz", ts("2025-01-01 00:00"), "email")], schemas.ERASURE_REQUESTS)
    out = {r["request_id"]: (r["matched"], r["history_versions"], r["repeat_request"]) for r in
           privacy.erasure_request_coverage(req, cust, hist).collect()}
    assert out == {1: (True, 2, True), 2: (True, 2, False), 3: (False, 0, False), 4: (False, 0, False)}


def test_a_table_is_whole_before_during_and_after_a_replacement(spark, tmp_path):
    root = str(tmp_path / "wh")
    old = spark.createDataFrame(CUSTOMERS, schemas.BRONZE_CUSTOMER)
    tables.write_new_table(old, root, "bronze", "customer")

    def ids():
        return sorted(r["customer_id"] for r in tables.read_table(spark, root, "bronze", "customer").collect())

    before = ids()
    # a replacement that died, or has not finished writing
    old.limit(1).write.parquet(tables.path_of(root, "bronze", "customer") + ".1")
    assert ids() == before
    reader = tables.read_table(spark, root, "bronze", "customer")
    tables.replace_table(tables.read_stored(spark, root, "bronze", "customer").filter("customer_id = 'c1'"),
                         root, "bronze", "customer")
    assert ids() == ["c1"] and reader.count() == len(before)
    tables.append_table(old.filter("customer_id = 'c3'"), root, "bronze", "customer")
    assert ids() == ["c1", "c3"]
    for _ in range(4):
        tables.replace_table(tables.read_stored(spark, root, "bronze", "customer"), root, "bronze", "customer")
    assert ids() == ["c1", "c3"] and reader.count() == len(before)  # planned five versions ago
    tables.clear_superseded(spark, root, "bronze", "customer")
    assert ids() == ["c1", "c3"]
    paths = [tables.slot(tables.path_of(root, "bronze", "customer"), n) for n in range(tables.SLOTS)]
    assert sorted(spark.read.schema(schemas.BRONZE_CUSTOMER).parquet(p).count() for p in paths) == [0, 0, 0, 0, 0, 2]
