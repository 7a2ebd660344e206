"""snapfold: change capture over repeated full JSON snapshots, on Spark.

A feed polls a service that answers with the whole state of a coin network as
one JSON array.  snapfold lands those snapshots, judges each one, and folds them
into four tables:

* ``currency`` - the current name and algorithm of every coin (type-1 upsert),
* ``currency_historical`` - every distinct (symbol, name, algo) version seen,
* ``network_status`` - a sparse log holding only readings that changed,
* ``network_status_latest`` - the last accepted snapshot, whole.

The same tables come out of one-snapshot loads (:mod:`snapfold.plans.loads`),
a one-pass replay of a whole archive (:mod:`snapfold.operators.replay`) and a
Structured Streaming job over a landing area (:mod:`snapfold.streaming`).
"""

__version__ = "0.1.0"
