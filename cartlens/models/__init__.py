"""Classifiers of the reorder label, fitted and scored as Spark jobs."""
from cartlens.models.mllib import DecisionTreeModel, GaussianNaiveBayesModel, LogisticRegressionModel

# The six classifiers compared on one split, by the name reports use.
MODEL_NAMES = ["boosted_trees", "logistic_regression", "linear_discriminant",
               "nearest_neighbors", "decision_tree", "gaussian_naive_bayes"]
