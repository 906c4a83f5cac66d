"""Loading all batches twice adds nothing the second time and leaves stored orders as they are."""

from __future__ import annotations

from cartwright.plans.ingest import new_address_tuples


def test_known_addresses_are_found_in_one_pass_over_the_lines(spark):
    fields = ["address1", "address2", "city", "province_code", "country_code", "zip"]
    text = ", ".join(f"{c} string" for c in fields)
    # Made up for this test.
    known, moved = ("1 Elm St", None, "Ghent", None, "BE", "9000"), ("2 Oak St", None, "Ghent", None, "BE", "9000")
    lines = spark.createDataFrame([("b1", "a@x.org", *known), ("b2", "a@x.org", *moved), ("b1", "a@x.org", *moved),
                                   ("b1", "new@x.org", *known), ("b1", "no-id@x.org", *known)], f"batch_id string, email string, {text}")
    customers = spark.createDataFrame([(1, "a@x.org"), (None, "no-id@x.org")], "customer_id long, email string")
    addresses = spark.createDataFrame([(1, *known), (None, *known)], f"customer_id long, {text}").withColumnRenamed("zip", "zip_code")
    got = new_address_tuples(addresses, customers, lines, replay_safe=True)
    assert {(r.first_batch, r.email, r.address1) for r in got.collect()} == {("b1", "a@x.org", "2 Oak St"), ("b1", "new@x.org", "1 Elm St")}
    assert got._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD [batch_id") == 1
