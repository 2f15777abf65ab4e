"""K-means clustering for all groups at once, with evaluation metrics and cluster profiles."""

from arealens.operators.clustering.description import (
    Trait,
    cluster_composition,
    describe_clusters,
    profile_clusters,
)
from arealens.operators.clustering.kmeans import (
    KMeansModel,
    assign_clusters,
    cluster_centers,
    elbow,
    kmeans,
)
from arealens.operators.clustering.silhouette import silhouette, silhouette_bounds

__all__ = [
    "KMeansModel",
    "Trait",
    "assign_clusters",
    "cluster_centers",
    "cluster_composition",
    "describe_clusters",
    "elbow",
    "kmeans",
    "profile_clusters",
    "silhouette",
    "silhouette_bounds",
]
