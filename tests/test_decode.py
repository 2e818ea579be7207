"""Message decoding on hand-written bodies, including malformed ones (all made up for the test)."""

from bazaar import schemas
from bazaar.plans import bronze
from bazaar.sources.messages import broker_envelope, decode_click_messages, decode_order_messages
from rows import ts

T0 = ts("2024-01-01 00:00")

ORDER_OK = ('{"event_id": "e1", "order_id": "o1", "customer": {"id": "c1", "name": "Ann ", "email": "a@x", '
            '"address": "1 Road", "city": "Town", "country": null}, "items": [{"product_id": "p1", "unit_price": 21.0, '
            '"quantity": 2, "stock": 5}, {"product_id": "p2", "unit_price": "cheap", "quantity": "two"}], '
            '"total_amount": 42.0, "currency": "USD", "status": "PLACED", "timestamp": 1704067200.9}')


def messages(spark, bodies):
    return spark.createDataFrame([(0, i, T0, b) for i, b in enumerate(bodies)], schemas.MESSAGE)


def test_order_bodies(spark):
    bodies = [ORDER_OK, '{"event_id": "e2", "order_id": "o2"', "[1, 2]", '"text"', "{}",
              '{"order_id": "o3", "items": [], "customer": null, "timestamp": "2024-01-01"}']
    rows = {r["sequence_number"]: r for r in decode_order_messages(messages(spark, bodies), True).collect()}
    ok = rows[0]
    assert ok["parse_ok"] and ok["customer_name"] == "Ann " and ok["customer_country"] is None
    assert [(i["product_id"], i["unit_price"], i["quantity"]) for i in ok["items"]] == [("p1", "21.0", "2"),
                                                                                       ("p2", "cheap", "two")]
    assert ok["event_ts"].timestamp() == 1704067200 and ok["has_customer"]
    assert [rows[i]["parse_ok"] for i in (1, 2, 3)] == [False, False, False]
    assert rows[1]["order_id"] is None
    assert rows[4]["parse_ok"] and rows[4]["items"] is None and not rows[4]["has_customer"]
    assert rows[5]["parse_ok"] and rows[5]["event_ts"] is None and rows[5]["items"] == []

    decoded = decode_order_messages(messages(spark, bodies + [ORDER_OK]), True)
    lines = bronze.order_lines(decoded.filter("sequence_number != 6").unionByName(
        decode_order_messages(messages(spark, [ORDER_OK]), True)))
    assert sorted((r["sequence_number"], r["line_no"]) for r in lines.collect()) == [(0, 0), (0, 1)]


def test_click_bodies(spark):
    bodies = ['{"event_id": "e1", "session_id": "s", "user_id": null, "url": "/cart ", "event_type": "add_to_cart", '
              '"user_agent": "x", "ip_address": "y", "timestamp": 1704067200}',
              '{"event_id": 12, "session_id": "s", "timestamp": "1704067200"}', '{"event_id": "e3"']
    rows = {r["sequence_number"]: r for r in decode_click_messages(messages(spark, bodies)).collect()}
    assert rows[0]["url"] == "/cart " and rows[0]["user_id"] is None and rows[0]["event_ts"] is not None
    assert rows[1]["parse_ok"] and rows[1]["event_id"] == "12" and rows[1]["event_ts"] is None
    assert not rows[2]["parse_ok"] and rows[2]["event_id"] is None


def test_values_keep_their_json_type(spark):
    """Numbers keep their digits; text fields of any other JSON type are null."""
    bodies = [
        '{"event_id": 1.50, "session_id": true, "user_id": {"a": 1}, "url": "{x} 12 \\"true\\", 3", "event_type": [1], '
        '"user_agent": "[", "ip_address": -1e2, "timestamp": 1704067200.5}',
        '{"event_id": "NaN", "session_id": "true", "user_id": "1.50", "timestamp": "NaN"}',
        "{'event_id': 'x'}", '{"event_id": "x"} junk', '{"event_id": "x"} {"event_id": "y"}', '{"event_id": "x"}}',
        '{"event_id": NaN}', '{"event_id": 01}', '{1: 2}', '{"event_id": "x", "timestamp": 1704067200000000}',
        ' {"event_id": "caf\\u00e9 \\\\", "session_id": 7} ',
    ]
    rows = [r for r in decode_click_messages(messages(spark, bodies)).orderBy("sequence_number").collect()]
    first = rows[0]
    assert (first["event_id"], first["session_id"], first["user_id"], first["url"], first["event_type"],
            first["user_agent"], first["ip_address"]) == ("1.50", None, None, '{x} 12 "true", 3', None, "[", "-1e2")
    assert first["event_ts"] is not None
    assert (rows[1]["event_id"], rows[1]["session_id"], rows[1]["user_id"], rows[1]["event_ts"]) == ("NaN", "true", "1.50", None)
    assert [r["parse_ok"] for r in rows] == [True, True, *[False] * 7, True, True]
    assert rows[9]["event_ts"] is None
    assert (rows[10]["event_id"], rows[10]["session_id"]) == ("café \\", "7")


def test_blanks_around_a_body_and_strings_like_structures(spark):
    bodies = [' \t\r\n{"event_id": "x"}\r\n\t ', '{"event_id": "x"}\u00a0', '{"event_id": "[a", "url": "\\"{b", "user_id": "{}", "session_id":"["}',
              '[{"event_id": "x"}]', "", " "]
    rows = decode_click_messages(messages(spark, bodies)).orderBy("sequence_number").collect()
    assert [r["parse_ok"] for r in rows] == [True, False, True, False, False, False]
    assert (rows[2]["event_id"], rows[2]["url"], rows[2]["user_id"], rows[2]["session_id"]) == ("[a", '"{b', "{}", "[")


def test_order_values_of_other_types(spark):
    bodies = ['{"order_id": "o1", "customer": "Ann", "items": [{"product_id": {}, "unit_price": 19.90, "quantity": 1e2}, null], '
              '"total_amount": "19.90"}',
              '{"order_id": "o2", "customer": {"id": 5}, "items": {"product_id": "p"}, "total_amount": 19.90}']
    one, two = decode_order_messages(messages(spark, bodies), True).orderBy("sequence_number").collect()
    assert one["parse_ok"] and one["order_id"] == "o1" and one["customer_id"] is None and one["total_amount"] is None
    assert (one["items"][0]["product_id"], one["items"][0]["unit_price"], one["items"][0]["quantity"]) == (None, "19.90", "1e2")
    assert two["parse_ok"] and two["items"] is None and two["customer_id"] == "5" and two["total_amount"] == 19.9


def test_broker_records_map_to_the_envelope(spark):
    records = spark.createDataFrame([(None, b'{"event_id": "e1"}', 3, 17, T0)],
                                    "key binary, value binary, partition int, offset long, timestamp timestamp")
    row = decode_click_messages(broker_envelope(records)).first()
    assert (row["partition_id"], row["sequence_number"], row["event_id"]) == (3, 17, "e1")
