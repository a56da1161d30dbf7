-- The model saved last, if all of its own numbers are finite.
SELECT *
FROM (SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)
WHERE isfinite(intercept) AND isfinite(target_mean) AND isfinite(target_std)
