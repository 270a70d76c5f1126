"""The log kept for a run, and the log fit to hand out. Secrets and hosts are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest

from hostlens.operators import activity, countries, parse, pseudonyms, ranking
from tests.conftest import clf_line, countries_df, deliveries

LINES = [clf_line("a.x.de", 3), clf_line("a.x.de", 5), clf_line("A.x.de"), clf_line("b.ca"), clf_line("10.0.0.1"), clf_line("deep.SG"), "", None, clf_line(".sg"), clf_line("ü x.de")]


def test_reports_read_the_kept_log_until_it_is_released(spark):
    log, cmap = deliveries(spark, LINES), countries_df(spark)
    kept = parse.cached_log(log)
    with kept as rows:
        assert sorted(map(str, rows.collect())) == sorted(map(str, parse.parse_log(log).collect()))
        tagged = countries.tag_country(rows, cmap)
        reports = [countries.requests_by_host(tagged), activity.day_range(rows), ranking.top_host(countries.requests_by_host(tagged))]
        for report in reports:  # none goes back to the text
            assert all(kept.path in f for f in report.inputFiles()) and report.count()
        assert os.path.isdir(kept.path)
    assert not os.path.exists(kept.path)
    with parse.cached_log(log.where("line_no < 3")) as rows:
        assert rows.count() == 2


def test_released_after_a_failing_report(spark):
    kept = parse.cached_log(deliveries(spark, LINES))
    with pytest.raises(RuntimeError), kept:
        raise RuntimeError
    assert not os.path.exists(kept.path)


@pytest.mark.parametrize("secret", ["a made-up secret", "long " * 30])
def test_pseudonyms(spark, secret, capsys):
    requests, cmap = parse.parse_log(deliveries(spark, LINES)), countries_df(spark)
    shared = pseudonyms.with_pseudonyms(requests, cmap, secret)
    assert shared.columns == requests.columns
    names = {}
    for old, new in zip(*(d.orderBy("line_no").collect() for d in (requests, shared)), strict=True):
        assert old[3:] == new[3:]
        suffix = next((s for s in (".de", ".ca", ".sg") if old.host.endswith(s)), "")
        expected = hmac.new(secret.encode(), old.host.encode(), hashlib.sha256).hexdigest() + suffix if old.host else ""
        assert new.host == expected
        names[old.host] = new.host
    assert len(set(names.values())) == len(names)
    for mode in ("extended", "codegen", "formatted"):
        shared.explain(mode)
    plans = capsys.readouterr().out
    padded = bytes(b ^ 0x36 for b in secret.encode())
    assert "sha2" in plans and secret[:9] not in plans and padded.hex()[:18] not in plans.lower()
    for report in (lambda r: countries.requests_by_country(countries.tag_country(r, cmap), cmap), activity.day_range):
        assert sorted(report(requests).collect()) == sorted(report(shared).collect())
    with pytest.raises(ValueError):
        pseudonyms.with_pseudonyms(requests, cmap, "")
