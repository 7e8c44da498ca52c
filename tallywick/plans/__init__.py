"""Batch logic organised by domain.

In each subpackage, ``jobs`` contains the entry points, which take a SparkSession and the input
directory. The other modules contain DataFrame transformations shared by batch and streaming jobs.
"""
