-- Example clean step for staged transactions: drop whole-row repeats, keeping one copy.
SELECT DISTINCT * FROM IDENTIFIER(:staged)
