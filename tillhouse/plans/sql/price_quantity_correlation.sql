-- uses: attach_means
SELECT count(*) AS group_count,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1,
          sum((x - mean_x) * (y - mean_y)) / count(*) / sqrt(var_samp(x) * var_samp(y)), NULL)
           AS correlation_coefficient,
       if(count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1, corr(x, y), NULL)
           AS pearson_coefficient
FROM attach_means AS points(name, x, y, mean_x, mean_y)
