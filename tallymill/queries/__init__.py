"""Ready-made queries: functions of a session and a folder of input tables that return one result.

Those that store or publish do so under `root`, by default a scratch folder that lasts as long as
the application. Dates default to the programme's first weeks and can be given as keywords.

Beside each module, `<module>_sql.py` states the same results in plain DuckDB SQL, written without
regard for scale. The tests compare the two.
"""
