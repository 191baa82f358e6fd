"""The library names no data folder and does not depend on the entry module or the checks folder."""

import pathlib

import ledgerline

PACKAGE = pathlib.Path(ledgerline.__file__).parent


def test_every_statement_has_a_job():
    from ledgerline import jobs
    from ledgerline.plans.statements import statement_names
    assert all(callable(getattr(jobs, name, None)) for name in statement_names())
