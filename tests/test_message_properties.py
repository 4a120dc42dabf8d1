"""Random message bodies: the Spark resolution agrees with the plain Python statement."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


from quire.functions import messages as mf
from tests.test_messages import ALIASES, brute_resolve

text = st.text(alphabet=st.sampled_from(list("ab /._-é受 ")), max_size=6)
scalar = st.one_of(st.none(), st.booleans(), st.integers(-3, 3), st.floats(-2, 2, allow_nan=False), text)
value = st.recursive(scalar, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(text, inner, max_size=2)), max_leaves=5)
payload = st.dictionaries(st.sampled_from(ALIASES + ("job_id", "bucket")), value, max_size=4)
body = st.one_of(
    payload.map(json.dumps),
    payload.map(lambda p: " \n" + json.dumps(p, ensure_ascii=False, indent=1) + " "),
    value.map(json.dumps),
    text,
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(body, min_size=1, max_size=12))
def test_random_bodies(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r["i"]: (r["keys"], r["valid"]) for r in mf.with_resolved(df).select("i", "keys", "valid").collect()}
    assert got == {i: brute_resolve(b) for i, b in enumerate(bodies)}
