"""Jobs: compositions of operators over a folder of input tables.

Every job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame.  Stages shared by several jobs are built
once per run (see :mod:`panelcast.plans.run`) and written to the workspace.
"""
