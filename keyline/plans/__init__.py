"""Jobs over a folder of captured topics, one function per result.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
building blocks that take DataFrames are exported as well, so streaming
applications and tests can run the same expressions on other inputs.
"""
