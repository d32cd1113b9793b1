"""DuckDB cross-checks of the detection queries that do not read image content."""

from feedmart.plans.inputs_sql import RUN_TIME

_LABELLED_BOXES_CTE = """
labelled AS (
    SELECT *, class_name AS detected_object_class FROM detector_boxes JOIN object_classes USING (class_id)
    WHERE confidence_score > 0.01 AND NOT isnan(confidence_score)
)"""

PENDING_IMAGES = """
SELECT message_id, image_path FROM raw_images ANTI JOIN raw_detections USING (image_path)
ORDER BY message_id, image_path
"""

STORE_DETECTOR_BOXES = f"""
WITH {_LABELLED_BOXES_CTE}
SELECT message_id, image_path, detected_object_class, confidence_score, detection_timestamp FROM raw_detections
UNION ALL
SELECT message_id, image_path, detected_object_class, arg_min(confidence_score, box_index), {RUN_TIME}
FROM labelled ANTI JOIN raw_detections USING (message_id, image_path, detected_object_class)
GROUP BY message_id, image_path, detected_object_class
"""

COMPARE_DETECTOR_RUNS = f"""
WITH {_LABELLED_BOXES_CTE},
earlier AS (SELECT DISTINCT image_path, detected_object_class, true AS was FROM raw_detections),
later AS (SELECT DISTINCT image_path, detected_object_class, true AS now FROM labelled)
SELECT detected_object_class, count(was AND now) AS in_both, count(*) - count(now) AS only_stored,
       count(*) - count(was) AS only_new, in_both / count(*) AS agreement
FROM earlier FULL JOIN later USING (image_path, detected_object_class)
WHERE detected_object_class IS NOT NULL
  AND image_path IN (SELECT image_path FROM detector_boxes INTERSECT SELECT image_path FROM raw_detections)
GROUP BY detected_object_class
"""

CONFIDENCE_THRESHOLD_SWEEP = """
SELECT c.class_id, threshold_percent, class_name, count(image_path) AS boxes, count(DISTINCT image_path) AS images,
       avg(confidence_score) AS mean_confidence
FROM (SELECT *, unnest([1, 10, 25, 50, 75, 90]) AS threshold_percent FROM object_classes) c
LEFT JOIN (SELECT DISTINCT * FROM detector_boxes WHERE NOT isnan(confidence_score)) b
  ON b.class_id = c.class_id AND confidence_score > threshold_percent / 100
GROUP BY ALL
"""
