"""DataFrame-to-DataFrame operators over the observation table and raw lines.

Every operator takes and returns a DataFrame and can be chained with
``DataFrame.transform``.  None collects to the driver or leaves the JVM.
"""
