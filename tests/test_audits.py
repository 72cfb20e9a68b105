"""Audits of single values: every rule of a table in one scan, each finding once."""

from pyspark.sql import functions as F

from shoplens.plans import audits
from shoplens.sources.tables import Tables


def test_missing_values_are_found_where_they_are(spark, odd_dir):
    t = Tables(spark, odd_dir)
    first = t.customers.where("account is not null and size(addresses) > 0").orderBy("customer_id").limit(1)
    person = first.first()
    broken = (first.withColumn("first_name", F.lit(None).cast("string"))
              .withColumn("account", F.col("account").withField("email", F.lit(None).cast("string")))
              .withColumn("addresses", F.transform("addresses", lambda a: a.withField("city", F.lit(None).cast("string")))))
    guest = t.customers.where("account is null").limit(1)
    before = {tuple(r) for r in audits.audit_required_values(t.with_tables(customers=first.union(guest))).collect()}
    after = {tuple(r) for r in audits.audit_required_values(t.with_tables(customers=broken.union(broken).union(guest))).collect()}
    who = str(person.customer_id)
    assert after - before == {
        ("customers", who, "customers.first_name", "NOT_NULL"), ("customers", who, "customers.account.email", "NOT_NULL"),
        *(("customers", str(a.address_id), "customers.addresses.city", "NOT_NULL") for a in person.addresses)}


def test_repeated_log_rows_give_one_finding(spark, odd_dir):
    t = Tables(spark, odd_dir)
    row = t.order_status_history.limit(1).withColumn("to_status", F.lit("x" * 51))
    found = audits.audit_domains(t.with_tables(order_status_history=row.union(row))).where("table_name = 'order_status_history'")
    assert [r.column_name for r in found.collect()] == ["order_status_history.to_status"]


def test_each_table_is_scanned_once(spark, odd_dir):
    for audit in (audits.audit_domains, audits.audit_required_values, audits.audit_unique_keys):
        plan = audit(Tables(spark, odd_dir))._jdf.queryExecution().optimizedPlan().toString()
        scans = [line.split("Relation [")[1] for line in plan.splitlines() if "Relation [" in line]
        assert len(scans) == len({s.split("#")[0] for s in scans}) > 5
