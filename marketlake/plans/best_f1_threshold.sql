-- Threshold maximising F1 on the validate rows, the lowest on a tie.
SELECT threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-9) AS f1
FROM pr_curve WHERE recall IS NOT NULL
ORDER BY f1 DESC, threshold ASC LIMIT 1
