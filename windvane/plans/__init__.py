"""Jobs: each reads the stored tables of a data folder and returns its result as a DataFrame.

Jobs with side effects (topic writes, audit and quarantine tables, archives)
write below the shared checkpoint folder (``spark.checkpoint.dir``) and return
what they wrote, read back.
"""
