import pandas as pd
import pytest

from marquee.operators import catalog as cat
from marquee.sources.tables import read_table
from tests import serial
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_product_requests_equals_serial_model(spark, scale):
    folder = data_dir(scale)
    products = pd.read_parquet(f"{folder}/products.parquet")
    requests = pd.read_parquet(f"{folder}/product_requests.parquet")
    want_catalog, want_verdicts = serial.apply_products(products, requests)
    catalog, verdicts = cat.apply_product_requests(read_table(spark, folder, "products"),
                                                   read_table(spark, folder, "product_requests"))
    assert {r.request_id: r.error_code for r in verdicts.collect()} == want_verdicts
    got = {}
    for r in catalog.collect():
        got[r.id] = {**{f: getattr(r, f) for f in serial.FIELDS}, "updated_at": pd.Timestamp(r.updated_at, tz="UTC")}
    want = {k: {**{f: (None if v[f] is None else (int(v[f]) if f == "stock" else v[f])) for f in serial.FIELDS},
                "updated_at": pd.Timestamp(v["updated_at"]).tz_convert("UTC")} for k, v in want_catalog.items()}
    assert got == want
