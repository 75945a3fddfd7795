-- The stream ends with the clusters that a single pass over all submissions finds.
SELECT * FROM submission_clusters
