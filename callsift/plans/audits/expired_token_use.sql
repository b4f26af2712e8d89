-- uses: answered
SELECT function_name, ts::DATE AS day, count(*) AS handled,
    count(*) FILTER (exp IS NULL) AS no_expiry, count(*) FILTER (past) AS expired,
    count(DISTINCT sub) FILTER (past AND sub <> '') AS expired_subjects,
    min(exp) FILTER (past) AS oldest_exp
FROM (SELECT *, exp::HUGEINT * 1000000 <= epoch_us(ts) AS past FROM answered_once)
WHERE outcome = 'handled' GROUP BY ALL
