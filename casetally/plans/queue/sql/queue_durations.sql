-- The durations of the variants' rows, one per metric, without the nulls.
-- uses: queue_variant_rows
SELECT * FROM queue_variant_rows
UNPIVOT (duration FOR metric IN (
    transfer_to_review AS 'Transfer to Review', in_review AS 'In Review',
    time_to_close AS 'Time to Close'
))
