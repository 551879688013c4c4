"""Readers for topics, text folders and the JDBC dimension, as tables or as streams."""
