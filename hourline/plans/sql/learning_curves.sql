WITH RECURSIVE logged AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY epoch) AS step
    FROM (
        SELECT DISTINCT model_id, epoch,
               if(isfinite(train_loss), train_loss, NULL) AS train_loss,
               if(isfinite(val_loss), val_loss, NULL) AS val_loss
        FROM epoch_losses
    )
), walk AS (
    SELECT DISTINCT model_id, 0::BIGINT AS step, 'inf'::DOUBLE AS best_loss, 0::BIGINT AS best_step
    FROM logged
    UNION ALL
    SELECT model_id, logged.step,
           if(val_loss < best_loss - 1e-6, val_loss, best_loss),
           if(val_loss < best_loss - 1e-6, logged.step, best_step)
    FROM walk JOIN logged USING (model_id)
    WHERE logged.step = walk.step + 1 AND walk.step - best_step < 30
)
SELECT model_id, epoch + 1 AS epoch_no, train_loss, val_loss,
       step = max(best_step) OVER (PARTITION BY model_id) AS is_best,
       step - best_step = 30 AS is_stop
FROM walk JOIN logged USING (model_id, step)
