"""Spark ML models for tasks that lexicons and rules cannot handle.

Features are built with column expressions and training is distributed. Only the models, whose
size is bounded by a vocabulary limit, are ever held on a single node.
"""
