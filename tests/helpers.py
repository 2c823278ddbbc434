import datetime as dt

FACT_SCHEMA = (
    "record_id bigint, date date, team string, resource_category string, resource_name string, "
    "cost double, utilization int, is_weekend boolean, month int, quarter string, "
    "billing_account string, ingested_at timestamp"
)


def fact(day, team="A", cat="Compute", cost=10.0, util=50, name="r1", rid=1, account="BA-1", ingested=None, quarter=None):
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    q = quarter if quarter is not None else (None if d is None else f"Q{(d.month - 1) // 3 + 1}")
    ts = ingested or (None if d is None else dt.datetime.combine(d, dt.time(12)) + dt.timedelta(days=1))
    return (
        rid, d, team, cat, name, cost, util,
        None if d is None else d.weekday() >= 5,
        None if d is None else d.month,
        q, account, ts or dt.datetime(2024, 1, 1),
    )


def facts_df(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)
