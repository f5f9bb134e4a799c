"""The copy of the clean table for others; the keys are made up for the test."""

import hashlib
import hmac

import pytest

from accesslens.operators import clients, sharing
from accesslens.plans import reports
from accesslens.sources.tables import access_log


def test_pseudonyms_are_keyed_and_stable(spark, data_dir):
    key = b"made-up test key 1"
    logs = access_log(spark, f"{data_dir}/odd")
    copy = reports.pseudonymized_clean_copy(spark, f"{data_dir}/odd", key)
    assert copy.columns == logs.columns and copy.where("endpoint like '%?%'").count() == 0
    name = lambda ip: ip if ip in (None, "", "-") else "client-" + hmac.new(key, ip.encode(), hashlib.sha256).hexdigest()
    expected = [name(r.ip_address and r.ip_address.strip(" ")) for r in logs.select("ip_address").collect()]
    assert sorted(map(str, expected)) == sorted(str(r.ip_address) for r in copy.select("ip_address").collect())
    counts = [sorted(map(str, clients.distinct_clients_per_hour(x).collect())) for x in (logs, copy)]
    assert counts[0] == counts[1]
    with pytest.raises(ValueError):
        sharing.pseudonymized(logs, b"short")
