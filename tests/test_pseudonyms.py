import hmac

from helpers import norm, rows_of
from sitestream.plans.landed import pseudonymised_copy
from sitestream.operators.pseudonyms import pseudonymise
from sitestream.schema import LANDED_COLUMNS, LANDED_SCHEMA
from sitestream.sources.tables import read_landed


def digest(text, key="site-demo-key"):
    return None if text is None else hmac.new(key.encode(), text.encode(), "sha256").hexdigest()


def test_copy_equals_digests_of_each_row(spark, sf001):
    """Every row, with all columns but two unchanged."""
    user, email = LANDED_COLUMNS.index("user_id"), LANDED_COLUMNS.index("email")
    want = []
    for row in read_landed(spark, f"{sf001}/site_landed.parquet").select(*LANDED_COLUMNS).collect():
        values = [norm(v) for v in row]
        values[user] = digest(row.user_id)
        values[email] = digest(None if row.email is None else row.email.strip().lower())
        want.append(tuple(values))
    got = pseudonymised_copy(spark, sf001)
    assert rows_of(got.select(*LANDED_COLUMNS)) == sorted(want, key=repr)
    assert digest("u0000000001") == "dbbe2ee6e191b9d8541f51afbbffcaf0de2b7e505a7ce46b5160a42287f244ae"


def test_odd_values_and_the_key_stays_out_of_the_plan(spark):
    """Addresses made up for the test."""
    people = [("", ""), (None, None), (" U1", " Äb@x.org\t"), ("u1", "äB@X.org")]
    rows = [{"user_id": u, "email": e} for u, e in people]
    out = pseudonymise(spark.createDataFrame(rows, LANDED_SCHEMA), "my secret")
    assert [(r.user_id, r.email) for r in out.collect()] == [
        (digest(u, "my secret"), digest(e and "äb@x.org", "my secret")) for u, e in people
    ]
    assert "my secret" not in out._jdf.queryExecution().toString()
