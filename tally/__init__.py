"""tally: Spark DataFrame operators and jobs for ranking students and summarising register sales.

The package is organised by role:

* ``tally.sources``   -- readers for the registrar CSV exports and the register JSON landing log,
                         and CSV sinks for the reports;
* ``tally.functions`` -- column expressions (amount parsing, name normalisation);
* ``tally.operators`` -- generic, column-parameterised operators (ranking, positional
                         percentiles, approximate summaries, null-safe joins);
* ``tally.plans``     -- the academic and sales reports composed from the operators, and the
                         batch jobs that read inputs and write tables;
* ``tally.streaming`` -- incremental versions of the sales totals and the student ranking.

Every operator takes and returns DataFrames and stays lazy unless its docstring says otherwise.
"""

__all__ = ["schemas"]
