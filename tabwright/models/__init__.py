"""Recipes, principal components, feature selection, linear and logistic models, and validation.

All passes over the data run in Spark. The size of the results collected to the driver depends only
on the number of features.
"""
