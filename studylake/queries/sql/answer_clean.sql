SELECT {int: userid paperviewid chapterid sitecourseid questionid majorid}, {text: useranswer istrue lasttime opertype},
       {int: paperid spendtime}, {score: score}, {int: question_answer}, {label: dt dn}
FROM {records: answer_log}
